-- uses: rated_orders
SELECT delay_day, count(*) AS orders, avg(review_score) AS mean_score, avg(bad_review) AS bad_rate,
    (SELECT avg((ceil(delay_days) >= delay_day)::INTEGER) FROM rated_orders WHERE bad_review = 1)
        AS tpr,
    (SELECT avg((ceil(delay_days) >= delay_day)::INTEGER) FROM rated_orders WHERE bad_review = 0)
        AS fpr
FROM (SELECT ceil(delay_days)::INTEGER AS delay_day, review_score, bad_review FROM rated_orders)
GROUP BY delay_day
