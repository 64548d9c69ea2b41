-- One row for each of the 16 category inputs of `inputs`, with the value as stored and as a model reads it.
WITH cells AS (
    FROM inputs UNPIVOT INCLUDE NULLS (stored FOR source_column IN (
        gender, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup,
        device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method,
        tenure_group
    ))
)
SELECT row_key, label, source_column, stored,
    list_position([
        'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines', 'internet_service', 'online_security',
        'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies', 'contract',
        'paperless_billing', 'payment_method', 'tenure_group'
    ], source_column) AS input_no,
    if(stored IN ('No internet service', 'No phone service'), 'No', coalesce(stored, 'nan')) AS category
FROM cells
