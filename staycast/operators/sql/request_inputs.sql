-- The inputs of all distinct requests, keyed by `row_key`.
WITH records AS (
    SELECT DISTINCT ON (request_id) request_id AS row_key, NULL::VARCHAR AS churn, * REPLACE (
        coalesce(senior_citizen = 'Yes', false)::INT AS senior_citizen,
        CASE WHEN isfinite(total_charges) THEN total_charges ELSE monthly_charges * tenure END::VARCHAR AS total_charges
    )
    FROM score_requests
)
SELECT * FROM $record_inputs
