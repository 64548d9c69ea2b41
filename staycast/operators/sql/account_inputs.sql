-- The inputs of all accounts, keyed by `row_key`.
WITH records AS (SELECT customer_id AS row_key, * FROM accounts)
SELECT * FROM $record_inputs
