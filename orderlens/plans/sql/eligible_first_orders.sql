-- uses: user_metrics, user_first_order
SELECT orders_obt.*, first_order_date, repurchase_within_90d AS returned
FROM user_metrics
JOIN user_first_order USING (user_id)
JOIN orders_obt ON order_id = first_order_id
WHERE eligible_repurchase_90d = 1
