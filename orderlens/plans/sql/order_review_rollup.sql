-- uses: typed_reviews
SELECT order_id, min(review_score) AS review_score
FROM typed_reviews
GROUP BY ALL
