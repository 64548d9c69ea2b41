WITH inputs AS $account_inputs,
categories AS (
    PIVOT (SELECT row_key, source_column, if(stored IS NULL, NULL, category) AS cleaned FROM $category_cells)
    ON source_column IN (
        'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines', 'internet_service', 'online_security',
        'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies', 'contract',
        'paperless_billing', 'payment_method'
    )
    USING max(cleaned)
),
numbers AS (
    SELECT row_key, customer_id, senior_citizen, tenure, monthly_charges, total_charges AS total, label FROM inputs
)
SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines,
    internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
    contract, paperless_billing, payment_method, monthly_charges,
    coalesce(total, (SELECT median(total) FROM numbers)) AS total_charges, total IS NULL AS total_filled, label
FROM numbers JOIN categories USING (row_key)
