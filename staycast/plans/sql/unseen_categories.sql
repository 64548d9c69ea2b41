WITH cells AS (
    (WITH inputs AS $account_inputs SELECT source_column, category, true AS is_account FROM $category_cells)
    UNION ALL
    (WITH inputs AS $request_inputs SELECT source_column, category, false FROM $category_cells)
)
SELECT source_column, category,
    count(*) FILTER (is_account) AS n_accounts, count(*) FILTER (NOT is_account) AS n_requests
FROM cells ANTI JOIN saved_features USING (source_column, category)
GROUP BY ALL
