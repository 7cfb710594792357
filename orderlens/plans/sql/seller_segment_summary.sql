-- uses: seller_segments
SELECT segment, count(*) AS sellers, sum(price)::DECIMAL(28, 2) AS price,
    avg(sla_breach_rate) AS mean_breach_rate,
    row_number() OVER (ORDER BY sum(price) DESC, segment)::INTEGER AS price_rank
FROM seller_segments
GROUP BY segment
