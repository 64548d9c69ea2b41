SELECT experiment, session_id, run_id, display_name AS champion, cv_auc_mean AS auc, cv_auc_std AS auc_std,
    cv_f1_mean AS f1, cv_precision_mean AS precision, cv_recall_mean AS recall,
    (SELECT count(*) FROM accounts) AS n_customers, (SELECT avg(label) FROM $account_inputs) AS churn_rate
FROM $champion_runs
