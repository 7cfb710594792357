-- uses: seller_peer_gap
SELECT *, median(price::DOUBLE) OVER () AS price_threshold,
    if(performance_gap - 0.05 > 1e-12,
        if(price::DOUBLE > price_threshold, 'Potential', 'Bad'),
        if(price::DOUBLE > price_threshold, 'Good', 'Standard')) AS segment
FROM seller_peer_gap
WHERE order_volume > 30
