WITH inputs AS $request_inputs
SELECT request_id, customer_id, requested_at, model_name, probability, risk_tier
FROM inputs JOIN $model_scores USING (row_key)
WHERE model_name = replace(model_choice, ' ', '_')
