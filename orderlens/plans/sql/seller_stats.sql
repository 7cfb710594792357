-- uses: stream_seller_breaches
SELECT seller_id, seller_state, order_volume, price, sla_breach_rate
FROM stream_seller_breaches LEFT JOIN raw_sellers USING (seller_id)
