-- uses: risk_exposure
SELECT *
FROM (
    SELECT count(*) AS active_sellers, count(*) FILTER (segment = 'Bad') AS bad_sellers,
        bad_sellers / nullif(active_sellers, 0) AS bad_share,
        ifnull(sum(order_volume * sla_breach_rate) FILTER (segment = 'Bad'), 0)
            AS bad_breached_orders,
        ifnull(sum(order_volume * sla_breach_rate), 0) AS total_breached_orders,
        ifnull(bad_breached_orders / nullif(total_breached_orders, 0), 0) AS concentration
    FROM seller_segments
)
POSITIONAL JOIN risk_exposure
