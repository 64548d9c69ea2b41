-- Uploaded lines with their kind and their unquoted fields.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM account_lines
),
numbers AS (
    SELECT *, trim(fields[3], e' \t\r\n') AS senior, trim(fields[6], e' \t\r\n') AS months,
        trim(fields[19], e' \t\r\n') AS charge
    FROM split
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(senior, '[+-]?[0-9]+') THEN TRY_CAST(senior AS INT) END AS senior_citizen,
        CASE WHEN regexp_full_match(months, '[+-]?[0-9]+') THEN TRY_CAST(months AS INT) END AS tenure,
        CASE WHEN regexp_full_match(charge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(charge AS DOUBLE) END AS monthly_charges
    FROM numbers
)
SELECT *,
    CASE WHEN coalesce(trim(raw_line, e' \t\r\n'), '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quotes'
        WHEN len(fields) != 21 THEN 'field_count'
        WHEN fields[1] = 'customer_id' THEN 'header'
        WHEN fields[1] IS NULL THEN 'no_id'
        WHEN senior IS NOT NULL AND senior_citizen IS NULL OR months IS NOT NULL AND tenure IS NULL
            OR charge IS NOT NULL AND NOT coalesce(isfinite(monthly_charges), false) THEN 'bad_number'
        ELSE 'valid'
    END AS line_kind
FROM typed
