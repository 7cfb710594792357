-- uses: orders_obt
SELECT count(*) AS incomplete_rows
FROM orders_obt
WHERE user_id IS NULL OR purchase_ts IS NULL OR delay_days IS NULL
