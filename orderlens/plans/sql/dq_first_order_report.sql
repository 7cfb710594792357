-- uses: first_order_categories, dq_key_coverage, dq_first_order_definition
SELECT parent_keys AS obt_users, child_rows AS first_order_rows, child_keys AS first_order_users,
    surplus_rows AS first_order_duplicate_users,
    (SELECT count(*) - count(DISTINCT [user_id, category]) FROM first_order_categories)
        AS first_order_categories_duplicate_pairs,
    (SELECT count(*) - count(user_id || first_order_id || first_purchase_ts) FROM user_first_order)
        AS first_order_null_required,
    (SELECT count(*) - count(user_id || category) FROM first_order_categories)
        AS first_order_categories_null_required,
    first_order_missing_in_obt,
    (SELECT count(*) FROM first_order_categories ANTI JOIN user_first_order USING (user_id))
        AS first_order_categories_orphan_users,
    first_order_not_min_purchase_ts, first_order_fk_mismatch, first_order_tie_break_mismatch,
    (SELECT count(*) FROM user_first_order ANTI JOIN first_order_categories USING (user_id))
        AS users_missing_first_order_categories
FROM dq_key_coverage POSITIONAL JOIN dq_first_order_definition
