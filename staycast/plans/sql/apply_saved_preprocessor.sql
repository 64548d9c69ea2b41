WITH inputs AS $account_inputs,
unseen AS (
    SELECT row_key, count(*) AS n FROM $category_cells ANTI JOIN saved_features USING (source_column, category)
    GROUP BY row_key
)
SELECT row_key AS customer_id, list(value ORDER BY feature_no) AS features, coalesce(n, 0)::INT AS n_unseen
FROM $saved_cells LEFT JOIN unseen USING (row_key)
GROUP BY ALL
