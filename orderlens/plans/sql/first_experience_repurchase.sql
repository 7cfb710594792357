-- uses: eligible_first_orders
SELECT delivery_status,
    CASE WHEN review_score <= 2 THEN 'bad' WHEN review_score > 2 THEN 'not_bad' ELSE 'none' END
        AS review_band,
    is_voucher_user, count(*) AS users, sum(returned)::BIGINT AS returning_users,
    avg(returned) AS repurchase_rate,
    avg(returned) / (SELECT nullif(avg(returned), 0) FROM eligible_first_orders) AS lift
FROM eligible_first_orders
GROUP BY delivery_status, review_band, is_voucher_user
