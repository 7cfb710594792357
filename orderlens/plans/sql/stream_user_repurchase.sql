-- uses: delivered_orders
SELECT user_id, count(*) AS orders, min(day) AS first_order_date, max(day) AS last_order_date,
    min(day) FILTER (day > first_day) AS return_date,
    if(return_date - first_order_date <= 90, 1, 0) AS returned_90d
FROM (
    SELECT user_id, purchase_ts::DATE AS day,
        min(purchase_ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM delivered_orders
    WHERE user_id IS NOT NULL AND purchase_ts IS NOT NULL
)
GROUP BY user_id
