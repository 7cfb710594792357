-- uses: rated_orders
WITH points AS (
    SELECT DISTINCT dense_rank() OVER later AS point_no, delay_days AS threshold,
        sum(1 - bad_review) OVER later / sum(1 - bad_review) OVER () AS fpr,
        sum(bad_review) OVER later / sum(bad_review) OVER () AS tpr
    FROM rated_orders
    WINDOW later AS (ORDER BY delay_days DESC)
    UNION ALL
    SELECT 0, NULL, 0, 0
)
SELECT point_no, threshold, fpr, tpr, sum(strip) OVER () AS auc
FROM (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS strip
    FROM points
    WINDOW curve AS (ORDER BY point_no)
)
