-- uses: orders_obt
SELECT purchase_month, delivery_status, count(*) AS orders, count(DISTINCT user_id) AS users,
    sum(gmv)::DECIMAL(28, 2) AS gmv,
    min(purchase_ts) AS first_purchase_ts, max(purchase_ts) AS last_purchase_ts
FROM orders_obt
GROUP BY ALL
