-- The label and features of all accounts under a preprocessor fitted on them.
WITH inputs AS $account_inputs, preprocessor AS $fit_preprocessor
SELECT customer_id, label, feature, feature_no, value FROM $encoded_cells JOIN inputs USING (row_key)
