WITH inputs AS $account_inputs,
missing AS (
    SELECT customer_id,
        20 - count(cell) FILTER (name != 'monthly_charges' OR isfinite(TRY_CAST(cell AS DOUBLE))) AS n_missing
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (customer_id))))
    GROUP BY customer_id
),
contracts AS (
    SELECT label, contract AS top_contract FROM inputs WHERE contract IS NOT NULL GROUP BY label, contract
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, contract) = 1
)
SELECT label, count(*) AS n_accounts, 100 * count(*) / (SELECT count(*) FROM accounts) AS pct_accounts,
    sum(n_missing)::BIGINT AS n_missing_cells, median(tenure::DOUBLE) AS median_tenure,
    median(monthly_charges) AS median_monthly_charges, top_contract
FROM inputs JOIN missing USING (customer_id) LEFT JOIN contracts USING (label)
GROUP BY label, top_contract
