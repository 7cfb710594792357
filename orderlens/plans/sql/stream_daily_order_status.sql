-- uses: typed_orders
-- raw_orders: distinct_updates
SELECT changed_at::DATE AS change_date, order_status, count(*) AS updates,
    count(*) FILTER (order_status = 'delivered' AND delivered_ts > estimated_ts)
        AS late_deliveries,
    count(*) FILTER (order_status = 'delivered' AND delivered_ts > estimated_ts + INTERVAL 3 DAY)
        AS severe_deliveries
FROM typed_orders
GROUP BY change_date, order_status
