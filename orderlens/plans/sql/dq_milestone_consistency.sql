-- uses: typed_orders
SELECT order_id, 'approved_before_purchase' AS rule_name,
    date_diff('second', approved_ts, purchase_ts) AS gap_seconds
FROM typed_orders WHERE approved_ts < purchase_ts
UNION ALL
SELECT order_id, 'carrier_before_approved', date_diff('second', carrier_ts, approved_ts)
FROM typed_orders WHERE carrier_ts < approved_ts
UNION ALL
SELECT order_id, 'delivered_before_carrier', date_diff('second', delivered_ts, carrier_ts)
FROM typed_orders WHERE delivered_ts < carrier_ts
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM typed_orders WHERE order_status = 'delivered' AND delivered_ts IS NULL
UNION ALL
SELECT order_id, 'time_without_delivered', NULL
FROM typed_orders WHERE order_status IS DISTINCT FROM 'delivered' AND delivered_ts IS NOT NULL
