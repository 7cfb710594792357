-- uses: dq_row_count, dq_amount, dq_domain, dq_consistency
SELECT *
FROM dq_row_count
POSITIONAL JOIN dq_amount
POSITIONAL JOIN (
    SELECT count(order_id) - count(DISTINCT order_id) AS duplicate_orders,
        count(*) - count(user_id) AS null_users,
        count(*) - count(delay_days) AS null_delays,
        count(*) - count(*) FILTER (has_review IN (0, 1)) AS invalid_has_review
    FROM orders_obt
)
POSITIONAL JOIN (SELECT invalid_rows AS invalid_review_score_domain FROM dq_domain)
POSITIONAL JOIN dq_consistency
