-- uses: user_first_order
SELECT count(*) - count(actual.order_id) AS first_order_missing_in_obt,
    count(*) FILTER (actual.user_id <> chosen.user_id OR actual.purchase_ts <> first_purchase_ts)
        AS first_order_fk_mismatch,
    count(*) FILTER (earliest_ts <> first_purchase_ts) AS first_order_not_min_purchase_ts,
    count(*) FILTER (earliest_id <> first_order_id) AS first_order_tie_break_mismatch
FROM user_first_order AS chosen
LEFT JOIN delivered_orders AS actual ON actual.order_id = first_order_id
LEFT JOIN (
    SELECT user_id AS buyer, min(purchase_ts) AS earliest_ts,
        first(order_id ORDER BY purchase_ts, order_id) AS earliest_id
    FROM delivered_orders
    WHERE purchase_ts IS NOT NULL
    GROUP BY user_id
) ON buyer = chosen.user_id
