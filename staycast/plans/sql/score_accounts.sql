WITH inputs AS $account_inputs
SELECT row_key AS customer_id, model_name, probability, (probability > 0.5)::INT AS prediction, risk_tier
FROM $model_scores
