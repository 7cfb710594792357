-- uses: user_metrics
SELECT primary_state, count(*) AS state_users
FROM user_metrics
WHERE eligible_repurchase_90d = 1 AND primary_state IS NOT NULL
GROUP BY ALL
ORDER BY state_users DESC, primary_state
LIMIT 3
