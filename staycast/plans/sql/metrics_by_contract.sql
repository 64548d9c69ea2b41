WITH scores AS (
    SELECT model_name, label, probability, coalesce(contract, 'nan') AS slice
    FROM $held_out_scores LEFT JOIN accounts USING (customer_id)
)
SELECT model_name, slice AS contract, n_scored, accuracy, precision, recall, f1, auc FROM $score_quality
