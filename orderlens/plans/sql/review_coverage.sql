-- uses: orders_obt
SELECT count(*) AS orders, count(review_score) AS reviewed_orders,
    avg(has_review) AS review_coverage
FROM orders_obt
