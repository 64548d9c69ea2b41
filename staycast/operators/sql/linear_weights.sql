-- The saved logistic model, one row per feature.
SELECT intercept, unnest(weights, recursive := true) FROM saved_models WHERE model_name = 'Logistic_Regression'
