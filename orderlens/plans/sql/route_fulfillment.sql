-- uses: orders_obt
SELECT seller_state, customer_state, count(*) AS orders, avg(approve_hours) AS mean_approve_hours,
    avg(handling_days) AS mean_handling_days, avg(shipping_days) AS mean_shipping_days,
    median(total_fulfill_days) AS median_total_days,
    avg((delivery_status = 'Late_Severe')::INTEGER) AS severe_late_rate
FROM orders_obt
JOIN (
    SELECT DISTINCT order_id, seller_state
    FROM raw_order_items LEFT JOIN raw_sellers USING (seller_id)
) USING (order_id)
GROUP BY ALL
