SELECT customer_id, features[1] AS senior_citizen, features[2] AS tenure, features[3] AS monthly_charges,
    features[4] AS total_charges, features[5] AS revenue_per_month, features[6] AS num_services
FROM $build_feature_store
