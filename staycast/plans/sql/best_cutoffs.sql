SELECT model_name, threshold, tp + fp AS n_flagged, precision, recall, 2 * tp / (tp + fp + n_churned) AS f1
FROM $roc_curve JOIN $roc_auc USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
