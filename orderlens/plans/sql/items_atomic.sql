-- uses: typed_items, orders_obt
SELECT order_id, order_item_id, product_id, seller_id, price,
    product_category_name_english AS category, review_score, has_review, delay_days,
    if(delay_days > 0, 1, 0) AS is_late
FROM typed_items
JOIN orders_obt USING (order_id)
LEFT JOIN raw_products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
