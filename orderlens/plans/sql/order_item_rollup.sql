-- uses: typed_items
SELECT order_id, count(*) AS items_cnt, count(DISTINCT seller_id) AS sellers_cnt,
    sum(price)::DECIMAL(28, 2) AS items_value,
    sum(freight_value)::DECIMAL(28, 2) AS freight_value
FROM typed_items
GROUP BY ALL
