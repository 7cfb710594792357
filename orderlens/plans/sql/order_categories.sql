-- uses: items_atomic
SELECT DISTINCT order_id, ifnull(category, 'unknown') AS category
FROM items_atomic
