SELECT order_id, product_id, seller_id,
    CASE WHEN order_item_id SIMILAR TO ' *-?\d{1,9} *'
        THEN try_cast(order_item_id AS INTEGER) END AS order_item_id,
    CASE WHEN trim(shipping_limit_date, ' ')
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(shipping_limit_date, ' ') >= '0001'
        THEN try_cast(trim(shipping_limit_date, ' ') AS TIMESTAMP) END AS shipping_limit_date,
    CASE WHEN price SIMILAR TO ' *-?\d{1,12}(\.\d\d?)? *'
        THEN try_cast(price AS DECIMAL(18, 2)) END AS price,
    CASE WHEN freight_value SIMILAR TO ' *-?\d{1,12}(\.\d\d?)? *'
        THEN try_cast(freight_value AS DECIMAL(18, 2)) END AS freight_value,
    source AS raw
FROM raw_order_items AS source
