-- uses: orders_obt
SELECT order_id, gmv, (items_value + freight_value)::DECIMAL(28, 2) AS billed,
    (gmv - billed)::DECIMAL(28, 2) AS difference,
    CASE WHEN items_cnt = 0 THEN 'no_lines' WHEN gmv = 0 THEN 'unpaid'
        WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS reason
FROM orders_obt
WHERE abs(gmv - items_value - freight_value) > 0.01
