-- The texts round half up from the shortest decimal spelling of the number.
SELECT session_id, board_rank, run_id, display_name,
    CASE board_rank WHEN 1 THEN 'Champion' ELSE 'Finalist' END AS badge,
    cv_auc_mean AS auc, cv_auc_std AS auc_std, cv_f1_mean AS f1, cv_accuracy_mean AS accuracy, cv_recall_mean AS recall,
    cv_auc_mean::VARCHAR::DECIMAL(18, 4)::VARCHAR AS auc_text,
    (100 * cv_auc_mean)::VARCHAR::DECIMAL(18, 0) || '%' AS auc_percent
FROM $ranked_runs
