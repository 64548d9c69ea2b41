WITH served AS (
    SELECT experiment, version_no, count(*) OVER (PARTITION BY experiment) AS n_production, run_id
    FROM model_versions WHERE model_stage = 'Production'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY experiment)
),
aucs AS (SELECT run_id, metric_value AS auc FROM $stream_run_metrics WHERE metric = 'cv_auc_mean'),
best AS (SELECT experiment, max(cv_auc_mean) AS best_auc FROM $ranked_runs GROUP BY experiment)
SELECT served.*, model_name, auc, best_auc, coalesce(best_auc > auc, false) AS is_behind
FROM served LEFT JOIN best USING (experiment) LEFT JOIN aucs USING (run_id) LEFT JOIN training_runs USING (run_id)
