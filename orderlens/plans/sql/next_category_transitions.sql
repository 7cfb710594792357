-- uses: first_order_categories
WITH next_orders AS (
    SELECT user_id, first(order_id ORDER BY purchase_ts, order_id) AS order_id
    FROM user_first_order JOIN orders_obt USING (user_id)
    WHERE purchase_ts::DATE > first_purchase_ts::DATE
    GROUP BY user_id
),
moves AS (
    SELECT user_id, bridge.category AS first_category, basket.category AS next_category
    FROM next_orders
    JOIN first_order_categories AS bridge USING (user_id)
    JOIN order_categories AS basket USING (order_id)
)
SELECT first_category, next_category, count(*) AS users, first_category_users,
    count(*) / first_category_users AS transition_share
FROM moves
JOIN (
    SELECT first_category, count(DISTINCT user_id) AS first_category_users FROM moves GROUP BY ALL
) USING (first_category)
GROUP BY first_category, next_category, first_category_users
