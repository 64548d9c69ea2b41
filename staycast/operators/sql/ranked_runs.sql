-- Finished runs with an AUC, ranked within their session.
SELECT *, replace(model_name, '_', ' ') AS display_name,
    row_number() OVER (PARTITION BY session_id ORDER BY cv_auc_mean DESC, started_at, run_id)::INT AS board_rank
FROM $measured_runs
WHERE run_status = 'FINISHED' AND cv_auc_mean IS NOT NULL
