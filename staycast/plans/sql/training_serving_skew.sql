WITH as_stored AS $account_inputs,
training AS (WITH inputs AS (FROM as_stored) FROM $linear_scores),
serving AS (
    WITH inputs AS (
        SELECT * REPLACE (coalesce(total_charges, monthly_charges * tenure) AS total_charges) FROM as_stored
    ),
    left_unset AS (FROM $category_cells WHERE stored IN ('No internet service', 'No phone service')),
    scored AS (
        SELECT row_key, 1 / (1 + exp(-intercept - sum(weight * value))) AS probability
        FROM $saved_cells JOIN $linear_weights USING (feature) ANTI JOIN left_unset USING (row_key, source_column)
        GROUP BY row_key, intercept
    )
    FROM $with_risk_tier
)
SELECT customer_id, training.probability AS probability_training, serving.probability AS probability_serving,
    training.risk_tier != serving.risk_tier AS tier_changed,
    coalesce(monthly_charges > (SELECT median(monthly_charges) FROM as_stored), false)::INT AS high_value_training,
    coalesce(monthly_charges > 65, false)::INT AS high_value_serving
FROM training JOIN serving USING (row_key)
