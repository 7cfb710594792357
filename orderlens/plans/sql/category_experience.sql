-- uses: order_categories
SELECT *
FROM (
    SELECT ifnull(category, 'unknown') AS category, count(*) AS line_count,
        ifnull(sum(price), 0)::DECIMAL(28, 2) AS price, count(DISTINCT seller_id) AS sellers
    FROM items_atomic
    GROUP BY 1
)
JOIN (
    SELECT category, count(*) AS orders, avg(if(delay_days > 0, 1, 0)) AS late_rate,
        avg(review_score) AS mean_score, avg((review_score <= 2)::INTEGER) AS bad_rate
    FROM order_categories JOIN orders_obt USING (order_id)
    GROUP BY category
) USING (category)
