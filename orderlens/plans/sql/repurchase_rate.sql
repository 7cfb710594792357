-- uses: user_metrics
SELECT count(*) AS users, count(repurchase_within_90d) AS eligible_users,
    count(*) FILTER (repurchase_within_90d = 1) AS returning_users,
    avg(repurchase_within_90d) AS repurchase_rate, avg(1 - repurchase_within_90d) AS churn_rate
FROM user_metrics
