-- uses: seller_segments
SELECT ifnull(sum(price), 0)::DECIMAL(28, 2) AS exposure, avg(sla_breach_rate) AS bad_breach_rate
FROM seller_segments
WHERE segment = 'Bad'
