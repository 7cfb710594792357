SELECT order_id, order_item_id, seller_id, shipping_limit_date FROM raw_order_items
