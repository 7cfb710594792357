-- uses: typed_current_orders, typed_orders, order_payment_rollup
WITH closed AS (
    SELECT order_id, min(try_cast(trim(closed_at, ' ') AS TIMESTAMP)) AS closed_ts
    FROM order_closures
    WHERE trim(closed_at, ' ') SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND trim(closed_at, ' ') >= '0001'
    GROUP BY order_id
), journeys AS (
    SELECT *,
        least(delivered_ts, if(order_status IN ('canceled', 'unavailable'), closed_ts, NULL))
            AS ended_ts,
        coalesce(
            (SELECT max(changed_at) FROM order_updates), (SELECT max(purchase_ts) FROM typed_orders)
        ) AS now
    FROM typed_current_orders LEFT JOIN closed USING (order_id)
), midnights AS (
    SELECT *,
        unnest(generate_series(purchase_ts::DATE::TIMESTAMP, least(ended_ts, now), INTERVAL 1 DAY))
            AS midnight
    FROM journeys
    WHERE ended_ts IS NOT NULL OR order_status IN ('created', 'approved', 'shipped')
)
SELECT midnight::DATE AS backlog_date, customer_state,
    CASE WHEN carrier_ts <= midnight THEN 'shipped' WHEN approved_ts <= midnight THEN 'approved'
        ELSE 'created' END AS stage,
    count(*) AS open_orders,
    count(*) FILTER (midnight > estimated_ts AND midnight <= estimated_ts + INTERVAL 3 DAY)
        AS late_small,
    count(*) FILTER (midnight > estimated_ts + INTERVAL 3 DAY) AS late_severe,
    ifnull(sum(gmv), 0)::DECIMAL(28, 2) AS gmv
FROM midnights
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN order_payment_rollup USING (order_id)
WHERE purchase_ts <= midnight AND (ended_ts IS NULL OR ended_ts > midnight)
GROUP BY ALL
