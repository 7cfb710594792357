-- uses: category_repurchase_rates
WITH counted AS (
    SELECT category, repurchased_users_90d AS returning_users
    FROM category_repurchase_rates
    WHERE repurchased_users_90d > 0
)
SELECT row_number() OVER (ORDER BY returning_users DESC, category)::INTEGER AS category_rank,
    category, returning_users, max(returning_users) OVER () >= 30 AS sample_sufficient
FROM counted
QUALIFY category_rank <= 10
UNION ALL
SELECT 1, 'N/A', 0, false WHERE NOT EXISTS (FROM counted)
