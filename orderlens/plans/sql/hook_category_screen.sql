-- uses: category_repurchase_rates
SELECT rates.*, (SELECT avg(repurchase_within_90d) FROM user_metrics) AS baseline_rate,
    screen_rank, ifnull(screen_rank <= 10, false) AS is_candidate
FROM category_repurchase_rates AS rates
LEFT JOIN (
    SELECT category,
        row_number() OVER (ORDER BY repurchase_rate_90d DESC, category)::INTEGER AS screen_rank
    FROM category_repurchase_rates
    WHERE acquisition_users > 500
) USING (category)
