-- uses: user_first_order
-- raw_orders: orders_upsert
SELECT * FROM user_first_order
