WITH checks(table_name, key_name) AS (
    VALUES ('raw_orders', 'order_id'), ('raw_orders', 'customer_id'),
        ('raw_order_reviews', 'review_id'), ('raw_order_reviews', 'order_id'),
        ('raw_order_items', 'order_id+order_item_id'),
        ('raw_order_payments', 'order_id+payment_sequential')
),
keyed(table_name, key_name, key_values, row_values) AS (
    SELECT 'raw_orders', 'order_id', [order_id], [*COLUMNS(*)] FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'customer_id', [customer_id], [*COLUMNS(*)]
    FROM raw_orders WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'raw_order_reviews', 'review_id', [review_id], [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', [order_id], [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_items', 'order_id+order_item_id', [order_id, order_item_id], [*COLUMNS(*)]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', 'order_id+payment_sequential', [order_id, payment_sequential],
        [*COLUMNS(*)]
    FROM raw_order_payments
),
per_key AS (
    SELECT table_name, key_name, count(*) AS n, count(DISTINCT row_values) AS versions
    FROM keyed
    GROUP BY table_name, key_name, key_values
)
SELECT table_name, key_name, ifnull(sum(n), 0)::BIGINT AS checked_rows, count(n) AS distinct_keys,
    checked_rows - distinct_keys AS surplus_rows,
    count(*) FILTER (versions > 1) AS conflicting_keys, ifnull(max(n), 0) AS max_rows_per_key
FROM checks LEFT JOIN per_key USING (table_name, key_name)
GROUP BY table_name, key_name
