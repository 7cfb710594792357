-- uses: typed_orders
-- raw_orders: orders_upsert
SELECT *, if(overdue_days <= 3, 'Late_Small', 'Late_Severe') AS delivery_status
FROM (
    SELECT order_id, order_status, estimated_ts,
        date_diff('microsecond', estimated_ts, (SELECT max(changed_at) FROM order_updates))
            / 86400e6 AS overdue_days
    FROM typed_orders
    WHERE order_status IN ('created', 'approved', 'shipped') AND delivered_ts IS NULL
)
WHERE overdue_days > 0
