WITH inputs AS $account_inputs, cells AS $saved_cells
SELECT a.feature AS feature_a, b.feature AS feature_b, avg(a.value) AS mean_a, covar_pop(a.value, b.value) AS covariance
FROM cells a JOIN cells b USING (row_key)
GROUP BY ALL
