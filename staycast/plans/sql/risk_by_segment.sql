WITH inputs AS (SELECT * REPLACE (coalesce(contract, 'nan') AS contract) FROM $account_inputs WHERE label = 0),
segments AS (
    SELECT contract, tenure_group, count(*) AS n_accounts, count(*) FILTER (probability >= 0.7) AS n_high_risk,
        sum(probability) AS expected_leavers, sum(probability * coalesce(monthly_charges, 0)) AS charges_at_risk
    FROM $linear_scores
    GROUP BY ROLLUP (contract, tenure_group) HAVING count(*) > 0
)
SELECT (contract IS NOT NULL)::INT + (tenure_group IS NOT NULL)::INT AS segment_level,
    * REPLACE (coalesce(contract, '(all)') AS contract, coalesce(tenure_group, '(all)') AS tenure_group)
FROM segments
