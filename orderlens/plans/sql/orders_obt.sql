-- uses: delivered_orders, order_item_rollup, order_payment_rollup, order_review_rollup
SELECT user_id, order_id, customer_state,
    purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
    date_diff('second', purchase_ts, approved_ts) / 3600 AS approve_hours,
    date_diff('second', approved_ts, carrier_ts) / 86400 AS handling_days,
    date_diff('second', carrier_ts, delivered_ts) / 86400 AS shipping_days,
    date_diff('second', purchase_ts, delivered_ts) / 86400 AS total_fulfill_days,
    date_diff('second', estimated_ts, delivered_ts) / 86400 AS delay_days,
    if(delay_days <= 0, 'OnTime', if(delay_days <= 3, 'Late_Small', 'Late_Severe'))
        AS delivery_status,
    ifnull(basket.items_cnt, 0) AS items_cnt,
    ifnull(basket.sellers_cnt, 0) AS sellers_cnt,
    ifnull(basket.items_value, 0) AS items_value,
    ifnull(basket.freight_value, 0) AS freight_value,
    ifnull(paid.is_voucher_user, 0) AS is_voucher_user,
    ifnull(paid.gmv, 0) AS gmv,
    if(paid.gmv > 0, basket.freight_value::DOUBLE / paid.gmv::DOUBLE, 0) AS freight_ratio,
    paid.gmv::DOUBLE / basket.items_cnt AS avg_item_price,
    ifnull(paid.payment_method, 'unknown') AS payment_method,
    review_score,
    (review_score IS NOT NULL)::INTEGER AS has_review,
    strftime(purchase_ts, '%Y-%m') AS purchase_month,
    isodow(purchase_ts)::INTEGER AS purchase_dow
FROM delivered_orders
LEFT JOIN order_item_rollup AS basket USING (order_id)
LEFT JOIN order_payment_rollup AS paid USING (order_id)
LEFT JOIN order_review_rollup USING (order_id)
