-- uses: rated_orders
SELECT delay_days, lateness, review_score,
    (rank() OVER (ORDER BY delay_days) + count(*) OVER (ORDER BY delay_days)) / 2 AS delay_rank,
    (rank() OVER (ORDER BY lateness) + count(*) OVER (ORDER BY lateness)) / 2 AS lateness_rank,
    (rank() OVER (ORDER BY review_score) + count(*) OVER (ORDER BY review_score)) / 2 AS score_rank
FROM rated_orders
