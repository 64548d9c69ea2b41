-- The stored scores that have both an outcome and a probability.
SELECT customer_id, model_name, fold, churn_label AS label, probability
FROM fold_scores
WHERE churn_label IN (0, 1) AND isfinite(probability)
