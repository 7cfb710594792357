-- uses: user_first_order, order_categories
SELECT user_id, category
FROM user_first_order JOIN order_categories ON order_id = first_order_id
