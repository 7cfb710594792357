-- uses: seller_segments
SELECT seller_id, seller_state, order_volume, price, sla_breach_rate, performance_gap,
    order_volume * sla_breach_rate AS expected_breached_orders,
    row_number() OVER (ORDER BY order_volume * sla_breach_rate DESC, seller_id) AS queue_position
FROM seller_segments
WHERE segment = 'Bad'
