SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, changed_at), update_id, changed_at
FROM order_updates
ORDER BY order_id, changed_at DESC, update_id DESC
