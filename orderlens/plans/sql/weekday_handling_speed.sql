-- uses: orders_obt
WITH timed AS (FROM orders_obt WHERE purchase_dow IS NOT NULL AND handling_days IS NOT NULL)
SELECT purchase_dow, purchase_dow IN (6, 7) AS is_weekend, count(*) AS orders,
    avg(handling_days) AS mean_days, median(handling_days) AS median_days,
    quantile_cont(handling_days, 0.9) AS p90_days,
    avg(handling_days) - (SELECT avg(handling_days) FROM timed) AS gap_days
FROM timed
GROUP BY purchase_dow
