-- uses: orders_obt
SELECT delivery_status, count(*) AS orders, avg(review_score) AS mean_score,
    median(review_score::DOUBLE) AS median_score
FROM orders_obt
WHERE has_review = 1
GROUP BY ALL
