-- uses: typed_items, delivered_orders
SELECT order_id, order_item_id, seller_id, price, shipping_limit_date, carrier_ts,
    if(carrier_ts > shipping_limit_date, 1, 0) AS is_sla_breach
FROM typed_items JOIN delivered_orders USING (order_id)
