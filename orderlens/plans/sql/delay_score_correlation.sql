-- uses: review_coverage, mean_ranks
SELECT *
FROM review_coverage
POSITIONAL JOIN (
    SELECT count(*) AS pair_count, nullif(corr(lateness, review_score), 'NaN') AS pearson,
        nullif(corr(lateness_rank, score_rank), 'NaN') AS spearman
    FROM mean_ranks
)
