-- uses: seller_sla_audit
SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_volume,
    ifnull(sum(price), 0)::DECIMAL(28, 2) AS price, sum(is_sla_breach)::BIGINT AS breaches,
    breaches / line_count AS sla_breach_rate
FROM seller_sla_audit
WHERE seller_id IS NOT NULL
GROUP BY seller_id
