-- uses: orders_obt
SELECT user_id, min(day) AS first_order_date, max(day) AS last_order_date, count(*) AS frequency,
    sum(gmv)::DECIMAL(28, 2) AS monetary,
    avg(delay_days) AS avg_delay_days,
    avg((delivery_status = 'Late_Severe')::INTEGER) AS severe_late_rate,
    first(customer_state ORDER BY purchase_ts DESC NULLS FIRST, order_id DESC)
        FILTER (customer_state IS NOT NULL AND user_id IS NOT NULL) AS primary_state,
    if(max(last_day) - min(day) >= 90, 1, 0) AS eligible_repurchase_90d,
    if(eligible_repurchase_90d = 1, max(if(age BETWEEN 1 AND 90, 1, 0)), NULL)
        AS repurchase_within_90d,
    sum(if(age <= 90, gmv, 0))::DECIMAL(28, 2) AS monetary_90d,
    sum(if(age <= 365, gmv, 0))::DECIMAL(28, 2) AS monetary_365d,
    monetary AS monetary_long
FROM (
    SELECT *, purchase_ts::DATE AS day, max(purchase_ts::DATE) OVER () AS last_day,
        if(user_id IS NULL, NULL, day - min(purchase_ts::DATE) OVER (PARTITION BY user_id)) AS age
    FROM orders_obt
)
GROUP BY user_id
