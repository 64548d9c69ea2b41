WITH inputs AS $account_inputs
SELECT source_column, category, count(*) AS n_accounts, sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM inputs) AS lift
FROM $category_cells
GROUP BY source_column, category
