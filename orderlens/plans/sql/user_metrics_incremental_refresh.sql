-- uses: user_metrics
-- raw_orders: orders_upsert
SELECT * FROM user_metrics
