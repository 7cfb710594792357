-- uses: user_rfm
SELECT r_score, f_score, m_score, count(*) AS users,
    count(*) / (SELECT count(*) FROM user_rfm) AS user_share,
    sum(monetary)::DECIMAL(28, 2) AS monetary,
    sum(monetary)::DOUBLE / (SELECT nullif(sum(monetary), 0)::DOUBLE FROM user_rfm)
        AS monetary_share,
    avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency
FROM user_rfm
GROUP BY r_score, f_score, m_score
