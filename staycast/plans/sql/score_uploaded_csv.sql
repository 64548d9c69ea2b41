WITH records AS (SELECT line_id AS row_key, * FROM $ingest_account_csv), inputs AS $record_inputs
SELECT line_id, file_name, customer_id, probability, risk_tier, 1 - probability AS retention_score FROM $linear_scores
