WITH quality AS $pooled_quality,
classes AS (
    SELECT model_name, 'Churn' AS report_line, precision, recall, f1, fn + tp AS support FROM quality
    UNION ALL
    SELECT model_name, 'No Churn', coalesce(tn / nullif(tn + fn, 0), 0), coalesce(tn / nullif(tn + fp, 0), 0),
        coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0), tn + fp
    FROM quality
)
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, accuracy, n_scored FROM quality
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
