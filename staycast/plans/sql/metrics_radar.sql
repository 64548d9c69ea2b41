SELECT run_id, unnest([1, 2, 3, 4, 5]) AS axis_no,
    unnest(['AUC', 'F1', 'Accuracy', 'Precision', 'Recall']) AS axis_name,
    session_id, board_rank, display_name,
    unnest([cv_auc_mean, cv_f1_mean, cv_accuracy_mean, cv_precision_mean, cv_recall_mean]) AS metric_value
FROM $ranked_runs
