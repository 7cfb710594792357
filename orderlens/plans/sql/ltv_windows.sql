-- uses: user_metrics
SELECT user_id, monetary_90d, monetary_365d, monetary_long FROM user_metrics
