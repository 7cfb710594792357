-- uses: user_metrics
SELECT *,
    (date_diff('day', last_order_date, max(last_order_date) OVER ()) + 1)::INTEGER AS recency_days,
    1 + if(recency_days <= 30, 1, 0) + if(recency_days <= 90, 1, 0)
        + if(recency_days <= 180, 1, 0) + if(recency_days <= 365, 1, 0) AS r_score,
    least(frequency, 5)::INTEGER AS f_score,
    ntile(5) OVER (ORDER BY monetary, user_id NULLS LAST)::INTEGER AS m_score,
    ntile(5) OVER (ORDER BY monetary_90d, user_id NULLS LAST)::INTEGER AS ltv90_score,
    ntile(5) OVER (ORDER BY monetary_365d, user_id NULLS LAST)::INTEGER AS ltv365_score,
    ntile(5) OVER (ORDER BY monetary_long, user_id NULLS LAST)::INTEGER AS ltvlong_score
FROM user_metrics
