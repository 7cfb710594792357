SELECT DISTINCT * FROM order_updates
