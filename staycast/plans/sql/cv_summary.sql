SELECT model_name, count(*)::INT AS n_folds,
    avg(accuracy) AS cv_accuracy_mean, stddev_pop(accuracy) AS cv_accuracy_std,
    avg(f1) AS cv_f1_mean, stddev_pop(f1) AS cv_f1_std,
    avg(auc) AS cv_auc_mean, stddev_pop(auc) AS cv_auc_std,
    avg(precision) AS cv_precision_mean, avg(recall) AS cv_recall_mean,
    avg(auc) IS NOT NULL AND row_number() OVER (ORDER BY avg(auc) DESC NULLS LAST, model_name) = 1 AS is_best
FROM $fold_metrics
GROUP BY model_name
