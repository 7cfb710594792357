-- uses: orders_obt
SELECT *, (review_score <= 2)::INTEGER AS bad_review, greatest(delay_days, 0) AS lateness
FROM orders_obt
WHERE review_score IS NOT NULL AND delay_days IS NOT NULL
