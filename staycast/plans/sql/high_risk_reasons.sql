WITH inputs AS $account_inputs,
pushes AS (
    SELECT customer_id, source_column, sum(phi) AS phi FROM $linear_attributions JOIN saved_features USING (feature)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY phi DESC, source_column)::INT AS reason_rank,
    source_column, phi, probability
FROM pushes JOIN $linear_scores USING (customer_id)
WHERE label = 0 AND probability >= 0.7 AND phi > 1e-9
QUALIFY reason_rank <= 3
