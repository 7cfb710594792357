SELECT order_id, payment_type,
    CASE WHEN payment_value SIMILAR TO ' *-?\d{1,12}(\.\d\d?)? *'
        THEN try_cast(payment_value AS DECIMAL(18, 2)) END AS payment_value,
    source AS raw
FROM raw_order_payments AS source
