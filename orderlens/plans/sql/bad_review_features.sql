-- uses: standardize
SELECT order_id, bad_review, z_delay_days, z_gmv, z_items_cnt, z_freight_value, payment_method,
    [(method = payment_method)::INTEGER FOR method IN list_sort(methods)[2:]] AS payment_indicators
FROM standardize
JOIN (
    SELECT *, (SELECT list(DISTINCT payment_method) FROM rated_orders) AS methods FROM rated_orders
) USING (order_id)
