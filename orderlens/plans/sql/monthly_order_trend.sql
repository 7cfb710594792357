-- uses: orders_obt
WITH months AS (
    SELECT purchase_month, date_trunc('month', min(purchase_ts)) AS first_day, count(*) AS orders,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (purchase_ts = first_ts) AS new_users,
        sum(gmv)::DECIMAL(28, 2) AS gmv, avg((delay_days > 0)::INTEGER) AS late_rate,
        avg(review_score) AS mean_score
    FROM (SELECT *, min(purchase_ts) OVER (PARTITION BY user_id) AS first_ts FROM orders_obt)
    WHERE purchase_month IS NOT NULL
    GROUP BY purchase_month
)
SELECT this.purchase_month, this.orders, this.users, this.new_users, this.gmv,
    if(earlier.gmv > 0, this.gmv::DOUBLE / earlier.gmv::DOUBLE - 1, NULL) AS gmv_growth,
    this.late_rate, this.mean_score
FROM months AS this
LEFT JOIN months AS earlier ON earlier.first_day + INTERVAL 1 MONTH = this.first_day
