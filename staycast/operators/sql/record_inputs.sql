-- The label and inputs of `records`, which have the columns of an account. Totals are not filled yet.
WITH spelled AS (
    SELECT *,
        CASE WHEN trim(total_charges, e' \t\r\n') SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            THEN TRY_CAST(trim(total_charges, e' \t\r\n') AS DOUBLE) END AS total_number
    FROM records
)
SELECT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN isfinite(total_number) THEN total_number END AS total_charges
    ),
    coalesce(lower(trim(churn, e' \t\r\n')) = 'yes', false)::INT AS label,
    len(list_filter(
        [online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies],
        lambda answer: answer = 'Yes'
    ))::INT AS num_services,
    CASE WHEN tenure BETWEEN 1 AND 12 THEN '0-1yr'
        WHEN tenure BETWEEN 13 AND 24 THEN '1-2yr'
        WHEN tenure BETWEEN 25 AND 48 THEN '2-4yr'
        WHEN tenure BETWEEN 49 AND 60 THEN '4-5yr'
        WHEN tenure > 60 THEN '5+yr'
        ELSE 'nan'
    END AS tenure_group
FROM spelled
