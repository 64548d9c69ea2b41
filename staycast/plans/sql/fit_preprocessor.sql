WITH inputs AS $account_inputs,
total_fill AS (SELECT coalesce(median(total_charges), 0) AS fill FROM inputs)
SELECT input_no::INT AS feature_no, source_column AS feature, source_column, '' AS category,
    coalesce(avg(value), 0) AS center,
    CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS spread,
    CASE source_column WHEN 'total_charges' THEN (SELECT fill FROM total_fill) ELSE center END AS fill_value
FROM (
    VALUES (0, 'senior_citizen'), (1, 'tenure'), (2, 'monthly_charges'), (3, 'total_charges'),
        (4, 'revenue_per_month'), (5, 'num_services')
) AS names (input_no, source_column)
LEFT JOIN $numeric_cells USING (input_no, source_column)
GROUP BY input_no, source_column
UNION ALL
SELECT 5 + row_number() OVER (ORDER BY input_no, category)::INT, source_column || '_' || category,
    source_column, category, 0, 1, 0
FROM $category_cells
GROUP BY input_no, source_column, category
