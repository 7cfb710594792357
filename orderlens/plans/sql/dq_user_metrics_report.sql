-- uses: user_metrics
SELECT count(*) AS metrics_rows, (SELECT count(DISTINCT user_id) FROM orders_obt) AS obt_users,
    ifnull(sum(frequency), 0)::BIGINT AS metrics_orders,
    (SELECT count(*) FROM orders_obt) AS obt_rows,
    ifnull(sum(monetary), 0)::DECIMAL(28, 2) AS metrics_gmv,
    (SELECT ifnull(sum(gmv), 0) FROM orders_obt)::DECIMAL(28, 2) AS obt_gmv,
    count(*) FILTER (monetary_365d NOT BETWEEN monetary_90d AND monetary_long)
        AS window_order_violations,
    count(*) FILTER ((eligible_repurchase_90d = 1) = (repurchase_within_90d IS NULL))
        AS eligibility_mismatch,
    count(*) FILTER (repurchase_within_90d = 1 AND frequency < 2)
        AS repurchase_without_second_order
FROM user_metrics
