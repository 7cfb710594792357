-- uses: typed_payments
SELECT step_no, write_mode, written,
    copies * (SELECT count(*) FROM typed_payments) AS row_count,
    (SELECT count(DISTINCT order_id) FROM typed_payments) AS distinct_orders,
    (copies * (SELECT ifnull(sum(payment_value), 0) FROM typed_payments))::DECIMAL(28, 2)
        AS total_value
FROM (
    VALUES (1, 'fail', true, 1), (2, 'append', true, 2), (3, 'fail', false, 2),
        (4, 'replace', true, 1)
) AS steps(step_no, write_mode, written, copies)
