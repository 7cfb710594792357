-- uses: eligible_first_orders
WITH bought AS (
    SELECT DISTINCT order_id, user_id, product_id, purchase_ts::DATE AS day
    FROM orders_obt JOIN raw_order_items USING (order_id)
    WHERE product_id IS NOT NULL
),
acquired AS (
    SELECT product_id, returned, EXISTS (
        FROM bought AS later
        WHERE later.user_id = bought.user_id AND later.product_id = bought.product_id
            AND later.day - bought.day BETWEEN 1 AND 90
    ) AS bought_again
    FROM eligible_first_orders JOIN bought USING (order_id)
)
SELECT product_id, count(*) AS acquisition_users, sum(returned)::BIGINT AS repurchased_users_90d,
    avg(returned) AS repurchase_rate_90d, count(*) FILTER (bought_again) AS same_product_users_90d
FROM acquired
GROUP BY product_id
