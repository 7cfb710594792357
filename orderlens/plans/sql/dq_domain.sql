-- uses: orders_obt
SELECT count(*) AS invalid_rows FROM orders_obt WHERE review_score NOT BETWEEN 1 AND 5
