SELECT line_id, file_name, fields[1] AS customer_id, fields[2] AS gender, senior_citizen, fields[4] AS partner,
    fields[5] AS dependents, tenure, fields[7] AS phone_service, fields[8] AS multiple_lines,
    fields[9] AS internet_service, fields[10] AS online_security, fields[11] AS online_backup,
    fields[12] AS device_protection, fields[13] AS tech_support, fields[14] AS streaming_tv,
    fields[15] AS streaming_movies, fields[16] AS contract, fields[17] AS paperless_billing,
    fields[18] AS payment_method, monthly_charges, fields[20] AS total_charges, fields[21] AS churn
FROM $parsed_lines
WHERE line_kind = 'valid'
