-- uses: mean_ranks
SELECT nullif(corr(delay_rank, score_rank), 'NaN') AS spearman FROM mean_ranks
