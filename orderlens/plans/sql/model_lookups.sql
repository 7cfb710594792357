-- uses: items_atomic, first_order_categories
WITH entries(model_name, column_name, key_value, id) AS (
    SELECT 'orders_obt', 'user_id', user_id, order_id FROM orders_obt
    UNION ALL SELECT 'orders_obt', 'purchase_ts', purchase_ts::VARCHAR, order_id FROM orders_obt
    UNION ALL SELECT 'orders_obt', 'delivery_status', delivery_status, order_id FROM orders_obt
    UNION ALL SELECT 'orders_obt', 'purchase_month', purchase_month, order_id FROM orders_obt
    UNION ALL SELECT 'items_atomic', 'seller_id', seller_id, order_id FROM items_atomic
    UNION ALL SELECT 'user_first_order', 'user_id', user_id, first_order_id FROM user_first_order
    UNION ALL SELECT 'user_first_order', 'first_order_id', first_order_id, first_order_id
    FROM user_first_order
    UNION ALL SELECT 'first_order_categories', 'user_id', user_id, user_id
    FROM first_order_categories
    UNION ALL SELECT 'first_order_categories', 'category', category, user_id
    FROM first_order_categories
), answers AS (
    SELECT model_name, column_name, key_value,
        (sum(count(*)) OVER (PARTITION BY model_name, column_name))::BIGINT AS model_rows,
        count(*) AS found_rows, min(id) AS min_id, max(id) AS max_id
    FROM entries
    GROUP BY model_name, column_name, key_value
)
SELECT model_name, column_name, probe, key_value, model_rows, found_rows, min_id, max_id
FROM (SELECT *, unnest(['smallest', 'greatest', 'commonest']) AS probe FROM answers)
WHERE key_value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_name, column_name, probe
    ORDER BY if(probe = 'commonest', found_rows, 0) DESC,
        if(probe = 'greatest', key_value, '') DESC, key_value
)
