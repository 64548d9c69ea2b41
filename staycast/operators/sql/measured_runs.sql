-- Every run with the current value of its eleven metrics.
WITH wide AS (
    PIVOT $stream_run_metrics
    ON metric IN (
        'cv_accuracy_mean', 'cv_accuracy_std', 'cv_f1_mean', 'cv_f1_std', 'cv_auc_mean', 'cv_auc_std',
        'cv_precision_mean', 'cv_recall_mean', 'train_accuracy', 'train_f1', 'train_auc'
    )
    USING max(metric_value) GROUP BY run_id
)
SELECT * FROM training_runs LEFT JOIN wide USING (run_id)
