-- uses: orders_obt, seller_sla_audit
SELECT delivery_status, handover, count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_status) AS status_share,
    sum(gmv)::DECIMAL(28, 2) AS gmv, avg(review_score) AS mean_score
FROM (
    SELECT *,
        CASE WHEN order_id IN (SELECT order_id FROM seller_sla_audit WHERE is_sla_breach = 1)
            THEN 'breached'
            WHEN order_id IN (SELECT order_id FROM seller_sla_audit
                WHERE shipping_limit_date IS NOT NULL AND carrier_ts IS NOT NULL)
            THEN 'kept'
            ELSE 'unknown' END AS handover
    FROM orders_obt
)
GROUP BY delivery_status, handover
