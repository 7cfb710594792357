-- uses: user_first_order
SELECT (SELECT count(DISTINCT user_id) FROM delivered_orders) AS parent_keys,
    count(*) AS child_rows, count(DISTINCT user_id) AS child_keys,
    count(user_id) - child_keys AS surplus_rows
FROM user_first_order
