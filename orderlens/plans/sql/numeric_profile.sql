-- uses: user_rfm
WITH measures AS (
    SELECT 'orders_obt' AS table_name, *
    FROM (SELECT COLUMNS(['delay_days', 'review_score', 'has_review', 'gmv'])::DOUBLE
        FROM orders_obt)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_rfm', *
    FROM (
        SELECT COLUMNS(
            * EXCLUDE (user_id, primary_state, first_order_date, last_order_date)
        )::DOUBLE
        FROM user_rfm
    )
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM measures
GROUP BY ALL
