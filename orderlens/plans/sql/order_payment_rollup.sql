-- uses: typed_payments
SELECT order_id, sum(payment_value)::DECIMAL(28, 2) AS gmv,
    CASE WHEN count(payment_type) > 0
        THEN array_to_string(list_sort(list_distinct(list(payment_type))), '+')
    END AS payment_method,
    list_contains(list_distinct(list(payment_type)), 'voucher')::INTEGER AS is_voucher_user
FROM typed_payments
GROUP BY order_id
