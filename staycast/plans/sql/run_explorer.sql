WITH listed AS (
    SELECT run_id, string_agg(param || '=' || coalesce(param_value, ''), ', ' ORDER BY param) AS params_text
    FROM (SELECT run_id, unnest(params, recursive := true) FROM training_runs) GROUP BY run_id
),
tagged AS (FROM (SELECT run_id, unnest(tags, recursive := true) FROM training_runs) WHERE tag = 'dataset'),
counted AS (SELECT run_id, count(*) AS n FROM $stream_run_metrics GROUP BY run_id)
SELECT run_id, experiment, model_name, run_status,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
    coalesce(params_text, '') AS params_text, tag_value AS dataset, coalesce(n, 0)::INT AS n_metrics,
    cv_auc_mean AS auc,
    run_status = 'FINISHED' AND cv_auc_mean IS NOT NULL AND row_number() OVER (
        PARTITION BY experiment, run_status ORDER BY cv_auc_mean DESC NULLS LAST, started_at, run_id
    ) = 1 AS is_best
FROM $measured_runs LEFT JOIN listed USING (run_id) LEFT JOIN tagged USING (run_id) LEFT JOIN counted USING (run_id)
