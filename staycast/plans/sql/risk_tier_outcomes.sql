WITH scored AS $held_out_scores,
tiers AS (
    SELECT model_name, sum(label) AS all_churned, unnest(['LOW RISK', 'MEDIUM RISK', 'HIGH RISK']) AS risk_tier
    FROM scored GROUP BY model_name
)
SELECT model_name, risk_tier, count(label) AS n_customers, count(*) FILTER (label = 1) AS n_churned,
    avg(label) AS churn_rate, avg(probability) AS mean_probability,
    n_churned / nullif(all_churned, 0) AS share_of_churners
FROM tiers LEFT JOIN $with_risk_tier USING (model_name, risk_tier)
GROUP BY model_name, risk_tier, all_churned
