SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY round(avg(abs(phi)), 12) DESC, feature)::INT AS importance_rank,
    feature, count(*) AS n_values, avg(abs(phi)) AS mean_abs_phi
FROM $counted_terms
GROUP BY model_name, feature
QUALIFY importance_rank <= 20
