-- uses: dq_obt_report, dq_first_order_report, dq_unique, user_metrics
WITH wide AS (
    SELECT ifnull(COLUMNS(*), 0)::DECIMAL(28, 2)
    FROM dq_obt_report
    POSITIONAL JOIN dq_first_order_report
    POSITIONAL JOIN (SELECT count(*) AS metrics_rows FROM user_metrics)
    POSITIONAL JOIN (SELECT surplus_rows AS duplicate_item_keys FROM dq_unique)
),
figures AS (UNPIVOT wide ON COLUMNS(*) INTO NAME figure VALUE amount),
pairs(check_name, counterpart) AS (
    VALUES ('obt_rows', 'raw_rows'), ('obt_gmv', 'raw_gmv'), ('first_order_rows', 'obt_users'),
        ('first_order_users', 'obt_users'), ('metrics_rows', 'obt_users')
)
SELECT own.figure AS check_name, own.amount AS observed, ifnull(other.amount, 0) AS expected,
    CASE WHEN abs(observed - expected) <= if(own.figure = 'obt_gmv', 0.01, 0) THEN 'pass'
        WHEN own.figure IN ('null_users', 'null_delays', 'users_missing_first_order_categories')
        THEN 'warn' ELSE 'fail' END AS status
FROM figures AS own
LEFT JOIN pairs ON pairs.check_name = own.figure
LEFT JOIN figures AS other ON other.figure = counterpart
WHERE own.figure NOT IN (SELECT counterpart FROM pairs)
