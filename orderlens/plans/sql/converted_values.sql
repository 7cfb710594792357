-- uses: typed_orders, typed_items, typed_payments, typed_reviews
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_id,
    order_purchase_timestamp AS raw_value, purchase_ts IS NOT NULL AS is_read, false AS is_outside
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'order_approved_at', order_id, order_approved_at,
    approved_ts IS NOT NULL, false
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'order_delivered_carrier_date', order_id, order_delivered_carrier_date,
    carrier_ts IS NOT NULL, false
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'order_delivered_customer_date', order_id, order_delivered_customer_date,
    delivered_ts IS NOT NULL, false
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'order_estimated_delivery_date', order_id, order_estimated_delivery_date,
    estimated_ts IS NOT NULL, false
FROM typed_orders
UNION ALL
SELECT 'raw_order_items', 'order_item_id', order_id, raw.order_item_id,
    order_item_id IS NOT NULL, order_item_id < 1
FROM typed_items
UNION ALL
SELECT 'raw_order_items', 'shipping_limit_date', order_id, raw.shipping_limit_date,
    shipping_limit_date IS NOT NULL, false
FROM typed_items
UNION ALL
SELECT 'raw_order_items', 'price', order_id, raw.price, price IS NOT NULL, price < 0
FROM typed_items
UNION ALL
SELECT 'raw_order_items', 'freight_value', order_id, raw.freight_value,
    freight_value IS NOT NULL, freight_value < 0
FROM typed_items
UNION ALL
SELECT 'raw_order_payments', 'payment_value', order_id, raw.payment_value,
    payment_value IS NOT NULL, payment_value < 0
FROM typed_payments
UNION ALL
SELECT 'raw_order_reviews', 'review_score', order_id, raw.review_score,
    review_score IS NOT NULL, review_score NOT BETWEEN 1 AND 5
FROM typed_reviews
