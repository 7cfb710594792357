SELECT order_id,
    CASE WHEN review_score SIMILAR TO ' *-?\d{1,9} *'
        THEN try_cast(review_score AS INTEGER) END AS review_score,
    source AS raw
FROM raw_order_reviews AS source
