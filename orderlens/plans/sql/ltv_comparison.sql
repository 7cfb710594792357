-- uses: user_metrics
SELECT avg(monetary_90d::DOUBLE) AS mean_monetary_90d,
    avg(monetary_long::DOUBLE) AS mean_monetary_long
FROM user_metrics
