WITH inputs AS $account_inputs,
scores AS (SELECT model_name, label, probability, 0 AS slice FROM $model_scores JOIN inputs USING (row_key))
SELECT model_name, tn, fp, fn, tp, accuracy, f1, auc FROM $score_quality
