-- uses: orders_obt
WITH purchases AS (
    SELECT user_id, gmv, purchase_ts, max(purchase_ts) OVER () AS last_ts,
        date_trunc('month', min(purchase_ts) OVER (PARTITION BY user_id)) AS cohort
    FROM orders_obt
    WHERE user_id IS NOT NULL AND purchase_ts IS NOT NULL
),
grid AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_users,
        unnest(generate_series(0, date_diff('month', cohort, max(last_ts)))) AS month_offset
    FROM purchases
    GROUP BY cohort
),
activity AS (
    SELECT cohort, date_diff('month', cohort, purchase_ts) AS month_offset,
        count(DISTINCT user_id) AS buyers, sum(gmv) AS spent
    FROM purchases
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset::INTEGER AS month_offset,
    cohort_users, ifnull(buyers, 0) AS active_users, active_users / cohort_users AS retention,
    ifnull(spent, 0)::DECIMAL(28, 2) AS gmv,
    sum(spent) OVER (PARTITION BY cohort ORDER BY month_offset)::DOUBLE / cohort_users
        AS cumulative_gmv_per_user
FROM grid LEFT JOIN activity USING (cohort, month_offset)
