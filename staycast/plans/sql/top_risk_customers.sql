WITH inputs AS (SELECT * REPLACE (coalesce(contract, 'nan') AS contract) FROM $account_inputs WHERE label = 0)
SELECT contract, row_number() OVER (PARTITION BY contract ORDER BY probability DESC, customer_id)::INT AS risk_rank,
    customer_id, probability, risk_tier
FROM $linear_scores
QUALIFY risk_rank <= 100
