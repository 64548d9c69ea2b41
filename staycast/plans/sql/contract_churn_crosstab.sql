SELECT contract, count(*) AS n_accounts, 100 * avg(1 - label) AS pct_stayed, 100 * avg(label) AS pct_churned
FROM $account_inputs
WHERE contract IS NOT NULL
GROUP BY contract
