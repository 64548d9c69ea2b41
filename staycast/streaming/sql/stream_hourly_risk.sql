WITH inputs AS $request_inputs
SELECT date_trunc('hour', requested_at) AS hour_start, risk_tier, count(*) AS n_requests,
    avg(probability) AS mean_probability
FROM $linear_scores
GROUP BY ALL
