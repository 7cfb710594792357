-- uses: category_pool
SELECT category, count(*) AS acquisition_users,
    sum(repurchase_within_90d)::BIGINT AS repurchased_users_90d,
    repurchased_users_90d / acquisition_users AS repurchase_rate_90d
FROM category_pool
GROUP BY category
