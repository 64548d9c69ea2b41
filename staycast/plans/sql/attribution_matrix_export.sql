WITH cells AS (
    SELECT * EXCLUDE (terms), unnest((SELECT list(feature) FROM saved_features)) AS feature FROM explanations
)
SELECT cells.* EXCLUDE (feature), list(phi ORDER BY feature_no) AS phi, count(term.phi)::INT AS n_present
FROM cells JOIN saved_features USING (feature) LEFT JOIN $counted_terms term USING (explanation_id, feature)
GROUP BY ALL
