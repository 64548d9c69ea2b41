WITH inputs AS $request_inputs,
links AS (
    SELECT request_id, experiment, version_no, run_id, saved_models.model_name
    FROM inputs
    LEFT JOIN customer_markets USING (customer_id)
    LEFT JOIN $production_models AS served USING (experiment)
    LEFT JOIN saved_models ON saved_models.model_name = served.model_name
)
SELECT links.*,
    CASE WHEN experiment IS NULL THEN 'no_market' WHEN version_no IS NULL THEN 'no_production'
        WHEN links.model_name IS NULL THEN 'no_model' ELSE 'scored'
    END AS outcome,
    probability, risk_tier
FROM links LEFT JOIN $model_scores AS scores ON row_key = request_id AND scores.model_name = links.model_name
