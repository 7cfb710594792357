-- uses: user_metrics
SELECT user_id, eligible_repurchase_90d, repurchase_within_90d FROM user_metrics
