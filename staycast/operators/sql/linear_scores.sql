-- `inputs` with the probability and risk tier of the saved logistic model.
WITH scored AS (
    SELECT row_key, 1 / (1 + exp(-intercept - sum(weight * value ORDER BY feature_no))) AS probability
    FROM $saved_cells JOIN $linear_weights USING (feature)
    GROUP BY row_key, intercept
)
SELECT * FROM inputs JOIN $with_risk_tier USING (row_key)
