-- uses: top_repurchaser_categories
SELECT category, returning_users, sample_sufficient
FROM top_repurchaser_categories
WHERE category_rank = 1
