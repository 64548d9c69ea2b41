WITH champions AS $champion_runs
SELECT experiment, version_no, run_id,
    CASE WHEN model_stage = 'Production' AND experiment IN (SELECT experiment FROM champions) THEN 'Archived'
        ELSE model_stage END AS model_stage,
    NULL AS algorithm, false AS is_new
FROM model_versions
UNION ALL
SELECT experiment,
    1 + coalesce((SELECT max(version_no) FROM model_versions WHERE experiment = champions.experiment), 0),
    run_id, 'Production', model_name, true
FROM champions
