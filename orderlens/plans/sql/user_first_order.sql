-- uses: delivered_orders
SELECT DISTINCT ON (user_id) user_id, order_id AS first_order_id, purchase_ts AS first_purchase_ts
FROM delivered_orders
ORDER BY user_id, purchase_ts NULLS LAST, order_id
