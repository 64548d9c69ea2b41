WITH finished AS (FROM training_runs WHERE run_status = 'FINISHED'),
sessions AS (SELECT experiment, max(session_id) AS session_id FROM finished GROUP BY experiment),
chosen AS (
    SELECT experiment, run_id, model_name,
        (SELECT 1 + coalesce(max(version_no), 0) FROM model_versions WHERE experiment = finished.experiment) version_no,
        (SELECT count(*) FROM model_versions WHERE experiment = finished.experiment AND model_stage = 'Production') AS n
    FROM finished JOIN sessions USING (experiment, session_id)
    WHERE lower(model_name) = 'random_forest'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id) = 1
)
SELECT experiment, session_id, CASE WHEN run_id IS NULL THEN 'not_found' ELSE 'promoted' END AS outcome,
    run_id, model_name, version_no, coalesce(n, 0) AS n_archived
FROM sessions LEFT JOIN chosen USING (experiment)
