-- One row for each of the six numeric inputs of `inputs`, with missing totals filled from `total_fill`.
WITH filled AS (SELECT *, coalesce(total_charges, (SELECT fill FROM total_fill)) AS total FROM inputs)
SELECT row_key, unnest(range(6)) AS input_no,
    unnest([
        'senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'revenue_per_month', 'num_services'
    ]) AS source_column,
    unnest([
        senior_citizen, tenure, monthly_charges, total, total / nullif(tenure::DOUBLE + 1, 0), num_services
    ]) AS value
FROM filled
