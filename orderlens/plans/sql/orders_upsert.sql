-- uses: latest_updates
SELECT * FROM latest_updates
UNION ALL BY NAME
SELECT * FROM raw_orders ANTI JOIN latest_updates USING (order_id)
