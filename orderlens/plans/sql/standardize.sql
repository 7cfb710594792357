-- uses: rated_orders
SELECT order_id, delay_days, gmv, items_cnt, freight_value,
    (delay_days - avg(delay_days) OVER ()) / nullif(stddev(delay_days) OVER (), 0) AS z_delay_days,
    (gmv - avg(gmv) OVER ()) / nullif(stddev(gmv) OVER (), 0) AS z_gmv,
    (items_cnt - avg(items_cnt) OVER ()) / nullif(stddev(items_cnt) OVER (), 0) AS z_items_cnt,
    (freight_value - avg(freight_value) OVER ()) / nullif(stddev(freight_value) OVER (), 0)
        AS z_freight_value
FROM (
    SELECT order_id, COLUMNS(['delay_days', 'gmv', 'items_cnt', 'freight_value'])::DOUBLE
    FROM rated_orders
)
