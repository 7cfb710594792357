WITH links(child_table, key_column, parent_table) AS (
    VALUES ('raw_orders', 'customer_id', 'raw_customers'),
        ('raw_order_items', 'order_id', 'raw_orders'),
        ('raw_order_payments', 'order_id', 'raw_orders'),
        ('raw_order_reviews', 'order_id', 'raw_orders'),
        ('raw_order_items', 'product_id', 'raw_products'),
        ('raw_order_items', 'seller_id', 'raw_sellers'),
        ('raw_products', 'product_category_name', 'category_translation')
),
children(child_table, key_column, id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id FROM raw_order_reviews
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL
    SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
),
parents(parent_table, id) AS (
    SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
    UNION ALL SELECT 'raw_products', product_id FROM raw_products
    UNION ALL SELECT 'raw_sellers', seller_id FROM raw_sellers
    UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
),
matched AS (
    SELECT *
    FROM (SELECT *, true AS in_child FROM links NATURAL JOIN children)
    FULL JOIN (SELECT *, true AS in_parent FROM links NATURAL JOIN parents)
        USING (child_table, key_column, parent_table, id)
)
SELECT child_table, key_column, parent_table,
    count(in_child) AS child_rows,
    count(in_child) FILTER (id IS NULL) AS null_key_rows,
    count(in_child) FILTER (in_parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (in_parent IS NULL) AS orphan_keys,
    count(DISTINCT id) FILTER (in_parent) AS parent_rows,
    count(in_parent) FILTER (in_child IS NULL) AS childless_parents
FROM links LEFT JOIN matched USING (child_table, key_column, parent_table)
GROUP BY ALL
