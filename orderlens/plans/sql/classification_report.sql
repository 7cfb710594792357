-- uses: rated_orders
WITH guesses AS (
    SELECT bad_review AS label, if(delay_days > 0, 1, 0) AS guess, unnest([0, 1]) AS class
    FROM rated_orders
    UNION ALL
    SELECT NULL, NULL, unnest([0, 1])
),
classes AS (
    SELECT if(class = 1, 'Bad Review', 'Not Bad') AS class_name,
        ifnull(avg((label = class)::INTEGER) FILTER (guess = class), 0) AS precision_score,
        ifnull(avg((guess = class)::INTEGER) FILTER (label = class), 0) AS recall_score,
        ifnull(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (label = class) AS support,
        ifnull(avg((label = guess)::INTEGER), 0) AS accuracy
    FROM guesses
    GROUP BY class
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT,
    max(accuracy)
FROM classes
UNION ALL
SELECT 'weighted avg',
    sum(precision_score * support) / greatest(sum(support), 1),
    sum(recall_score * support) / greatest(sum(support), 1),
    sum(f1_score * support) / greatest(sum(support), 1),
    sum(support)::BIGINT, max(accuracy)
FROM classes
