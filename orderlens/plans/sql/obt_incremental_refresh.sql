-- uses: orders_obt
-- raw_orders: orders_upsert
SELECT * FROM orders_obt
