-- uses: typed_orders
SELECT order_id, customer_unique_id AS user_id, customer_state,
    purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts
FROM typed_orders LEFT JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
