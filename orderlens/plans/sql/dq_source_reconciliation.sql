-- uses: typed_orders, typed_items, typed_payments
WITH ids AS (
    SELECT order_id,
        CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'unknown_order'
            WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN delivered_ts IS NULL THEN 'no_delivery_time'
            ELSE 'modelled' END AS fate
    FROM (
        SELECT order_id FROM raw_orders
        UNION SELECT order_id FROM raw_order_items
        UNION SELECT order_id FROM raw_order_payments
    ) LEFT JOIN typed_orders USING (order_id)
),
paid AS (SELECT fate, payment_value FROM ids JOIN typed_payments USING (order_id)),
sold AS (SELECT fate, price FROM ids JOIN typed_items USING (order_id))
SELECT outcome,
    (SELECT count(*) FROM ids WHERE fate = outcome) AS orders,
    (SELECT count(*) FROM paid WHERE fate = outcome) AS payment_rows,
    ifnull((SELECT sum(payment_value) FROM paid WHERE fate = outcome), 0)::DECIMAL(28, 2) AS paid,
    (SELECT count(*) FROM sold WHERE fate = outcome) AS line_rows,
    ifnull((SELECT sum(price) FROM sold WHERE fate = outcome), 0)::DECIMAL(28, 2) AS line_value
FROM unnest(['modelled', 'no_delivery_time', 'not_delivered', 'unknown_order']) AS kinds(outcome)
