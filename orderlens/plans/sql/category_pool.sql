-- uses: first_order_categories, user_metrics
SELECT bridge.user_id, category, repurchase_within_90d
FROM first_order_categories AS bridge
JOIN user_metrics ON user_metrics.user_id IS NOT DISTINCT FROM bridge.user_id
WHERE eligible_repurchase_90d = 1
