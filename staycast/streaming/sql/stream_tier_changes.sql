WITH inputs AS $request_inputs
SELECT request_id, customer_id, lag(request_id) OVER history AS previous_request_id,
    lag(risk_tier) OVER history AS previous_tier, risk_tier
FROM $linear_scores
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
QUALIFY risk_tier != previous_tier
