-- uses: risk_exposure
SELECT margin_pct, recovery_pct, 'Margin ' || margin_pct || '%' AS margin_label,
    'Recovery ' || recovery_pct || '%' AS recovery_label, exposure,
    exposure::DOUBLE * recovery_pct / 100 * margin_pct / 100 AS saved_profit
FROM (
    SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS recovery_pct
    FROM (SELECT exposure, unnest([10, 15, 20]) AS margin_pct FROM risk_exposure)
)
