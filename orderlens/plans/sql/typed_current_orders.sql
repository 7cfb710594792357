-- uses: typed_orders
-- raw_orders: orders_upsert
SELECT * FROM typed_orders
