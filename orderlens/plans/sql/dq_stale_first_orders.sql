-- uses: user_first_order, current_first_orders
SELECT user_id,
    CASE WHEN was.first_order_id IS NULL THEN 'new_user'
        WHEN is_now.first_order_id IS NULL THEN 'lost_user'
        WHEN was.first_order_id <> is_now.first_order_id THEN 'other_order'
        ELSE 'other_time' END AS finding,
    was.first_order_id AS stored_order_id, was.first_purchase_ts AS stored_purchase_ts,
    is_now.first_order_id AS current_order_id, is_now.first_purchase_ts AS current_purchase_ts
FROM user_first_order AS was FULL JOIN current_first_orders AS is_now USING (user_id)
WHERE user_id IS NOT NULL
    AND (was.first_order_id IS DISTINCT FROM is_now.first_order_id
        OR was.first_purchase_ts IS DISTINCT FROM is_now.first_purchase_ts)
