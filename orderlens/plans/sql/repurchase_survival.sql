-- uses: stream_user_repurchase
WITH spells AS (
    SELECT return_date,
        ifnull(return_date, (SELECT max(purchase_ts)::DATE FROM delivered_orders))
            - first_order_date AS day_no
    FROM stream_user_repurchase
),
days AS (
    SELECT day_no::INTEGER AS day_no,
        (SELECT count(*) FROM spells AS later WHERE later.day_no >= spells.day_no) AS at_risk,
        count(return_date) AS returned, count(*) - count(return_date) AS censored
    FROM spells
    GROUP BY spells.day_no
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY day_no) AS cumulative_rate FROM days
