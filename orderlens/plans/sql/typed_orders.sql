SELECT *,
    CASE WHEN trim(order_purchase_timestamp, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(order_purchase_timestamp, ' ') >= '0001'
        THEN try_cast(trim(order_purchase_timestamp, ' ') AS TIMESTAMP) END AS purchase_ts,
    CASE WHEN trim(order_approved_at, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(order_approved_at, ' ') >= '0001'
        THEN try_cast(trim(order_approved_at, ' ') AS TIMESTAMP) END AS approved_ts,
    CASE WHEN trim(order_delivered_carrier_date, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(order_delivered_carrier_date, ' ') >= '0001'
        THEN try_cast(trim(order_delivered_carrier_date, ' ') AS TIMESTAMP) END AS carrier_ts,
    CASE WHEN trim(order_delivered_customer_date, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(order_delivered_customer_date, ' ') >= '0001'
        THEN try_cast(trim(order_delivered_customer_date, ' ') AS TIMESTAMP) END AS delivered_ts,
    CASE WHEN trim(order_estimated_delivery_date, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(order_estimated_delivery_date, ' ') >= '0001'
        THEN try_cast(trim(order_estimated_delivery_date, ' ') AS TIMESTAMP) END AS estimated_ts
FROM raw_orders
