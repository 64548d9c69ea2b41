WITH inputs AS $account_inputs
SELECT customer_id, tenure_group,
    coalesce(total_charges, (SELECT median(total_charges) FROM inputs))
        / nullif(tenure::DOUBLE + 1, 0) AS revenue_per_month,
    coalesce(monthly_charges > (SELECT median(monthly_charges) FROM inputs), false)::INT AS high_value,
    num_services
FROM inputs
