-- uses: items_atomic, first_order_categories, user_rfm
SELECT 'orders_obt' AS model_name, count(*) AS row_count, 27 AS column_count,
    count(DISTINCT [order_id]) AS distinct_keys, ifnull(sum(gmv), 0)::DECIMAL(28, 2) AS total_amount
FROM orders_obt
UNION ALL
SELECT 'items_atomic', count(*), 10, count(DISTINCT (order_id, order_item_id)),
    ifnull(sum(price), 0)::DECIMAL(28, 2)
FROM items_atomic
UNION ALL
SELECT 'user_first_order', count(*), 3, count(DISTINCT [user_id]), NULL
FROM user_first_order
UNION ALL
SELECT 'first_order_categories', count(*), 2, count(DISTINCT [user_id, category]), NULL
FROM first_order_categories
UNION ALL
SELECT 'user_metrics', count(*), 13, count(DISTINCT [user_id]),
    ifnull(sum(monetary), 0)::DECIMAL(28, 2)
FROM user_metrics
UNION ALL
SELECT 'user_rfm', count(*), 20, count(DISTINCT [user_id]), ifnull(sum(monetary), 0)::DECIMAL(28, 2)
FROM user_rfm
