WITH bands AS (SELECT model_name, unnest(['LOW RISK', 'MEDIUM RISK', 'HIGH RISK']) AS risk_tier FROM saved_models)
SELECT model_name, risk_tier, count(customer_id) AS n_accounts,
    100 * count(customer_id) / (SELECT nullif(count(*), 0) FROM accounts) AS pct_accounts,
    count(*) FILTER (prediction = 1) AS n_above_half
FROM bands LEFT JOIN $score_accounts USING (model_name, risk_tier)
GROUP BY model_name, risk_tier
