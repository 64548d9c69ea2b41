SELECT run_id, metric, metric_value, logged_at
FROM run_metrics
WHERE isfinite(metric_value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, metric_value DESC) = 1
