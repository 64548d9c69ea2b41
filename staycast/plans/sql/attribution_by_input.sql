WITH sums AS (
    SELECT explanation_id, model_name, coalesce(source_column, feature) AS source, sum(phi) AS phi
    FROM $counted_terms LEFT JOIN saved_features USING (feature)
    GROUP BY ALL
)
SELECT model_name, source AS source_column, count(*) AS n_explanations, avg(abs(phi)) AS mean_abs_phi,
    avg(abs(phi)) / nullif(sum(avg(abs(phi))) OVER (PARTITION BY model_name), 0) AS importance_share
FROM sums
GROUP BY model_name, source
