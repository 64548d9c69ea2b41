SELECT request_id, senior_citizen, total_charges, total_charges / nullif(tenure::DOUBLE + 1, 0) AS revenue_per_month,
    tenure_group, coalesce(monthly_charges > 65, false)::INT AS high_value, num_services
FROM $request_inputs
