WITH inputs AS $account_inputs, cells AS $saved_cells,
means AS (FROM (SELECT feature, avg(value) AS mean FROM cells GROUP BY feature) JOIN $linear_weights USING (feature))
SELECT row_key AS customer_id, feature, value AS feature_value, weight * (value - mean) AS phi,
    intercept + (SELECT sum(weight * mean) FROM means) AS base_value
FROM cells JOIN means USING (feature)
