WITH inputs AS $account_inputs
SELECT 'tenure' AS column_name, count(tenure) AS n_values, count(*) - count(tenure) AS n_skipped,
    median(tenure::DOUBLE) AS median
FROM inputs
UNION ALL
SELECT 'monthly_charges', count(monthly_charges), count(*) - count(monthly_charges), median(monthly_charges) FROM inputs
UNION ALL
SELECT 'total_charges', count(total_charges), count(*) - count(total_charges), median(total_charges) FROM inputs
