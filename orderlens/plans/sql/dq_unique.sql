-- uses: items_atomic
SELECT count(*) - count(DISTINCT (order_id, order_item_id)) AS surplus_rows FROM items_atomic
