-- uses: orders_obt
SELECT (SELECT count(*) FROM orders_obt) AS obt_rows, count(delivered_ts) AS raw_rows
FROM typed_orders
WHERE order_status = 'delivered'
