WITH inputs AS $request_inputs,
numbers AS (
    SELECT request_id, unnest(['tenure', 'monthly_charges', 'total_charges']) AS column_name,
        unnest([tenure, monthly_charges, total_charges]) AS value,
        unnest([0, 18, 0]) AS low, unnest([72, 120, 9000]) AS high
    FROM score_requests
)
SELECT request_id, column_name, 'out_of_range' AS problem FROM numbers
WHERE isfinite(value) AND (value < low OR value > high)
UNION
SELECT request_id, column_name, 'missing' FROM numbers
WHERE NOT coalesce(isfinite(value), false) AND column_name != 'total_charges'
UNION
SELECT request_id, 'senior_citizen', CASE WHEN senior_citizen IS NULL THEN 'missing' ELSE 'unknown_value' END
FROM score_requests WHERE coalesce(senior_citizen, '') NOT IN ('No', 'Yes')
UNION
SELECT row_key, source_column, CASE WHEN stored IS NULL THEN 'missing' ELSE 'unknown_value' END
FROM $category_cells LEFT JOIN saved_features USING (source_column, category)
WHERE source_column != 'tenure_group' AND (stored IS NULL OR feature IS NULL)
