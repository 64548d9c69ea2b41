WITH inputs AS $request_inputs
SELECT customer_id, request_id, requested_at, probability, risk_tier,
    count(*) OVER (PARTITION BY customer_id) AS n_requests
FROM $linear_scores
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
