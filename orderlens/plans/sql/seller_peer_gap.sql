-- uses: seller_stats
SELECT *,
    avg(sla_breach_rate) FILTER (seller_state IS NOT NULL) OVER (PARTITION BY seller_state)
        AS state_avg_breach_rate,
    sla_breach_rate - state_avg_breach_rate AS performance_gap
FROM seller_stats
