-- uses: user_metrics
SELECT user_id, first_order_date, last_order_date, frequency, monetary, avg_delay_days,
    severe_late_rate
FROM user_metrics
