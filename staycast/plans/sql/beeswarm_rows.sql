SELECT explanation_id, feature, model_name, customer_id, importance_rank,
    CASE WHEN isfinite(feature_value) THEN feature_value END AS feature_value, phi
FROM $counted_terms JOIN $attribution_top_features USING (model_name, feature)
