WITH records AS (SELECT customer_id AS row_key, * FROM $merge_account_updates), inputs AS $record_inputs
SELECT customer_id, update_id, label, list(value ORDER BY feature_no) AS features
FROM inputs JOIN $saved_cells USING (row_key)
GROUP BY ALL
