-- uses: rated_orders
SELECT count(*) AS pair_count, nullif(corr(delay_days, review_score), 'NaN') AS pearson
FROM rated_orders
