-- uses: user_metrics
SELECT user_id, primary_state FROM user_metrics WHERE primary_state IS NOT NULL
