WITH columns AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type
    FROM (DESCRIBE accounts)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_no, data_type, data_type != 'string' AS is_numeric,
    count(cell) FILTER (data_type != 'double' OR isfinite(TRY_CAST(cell AS DOUBLE))) AS n_present,
    (SELECT count(*) FROM accounts) - n_present AS n_missing,
    count(*) FILTER (trim(cell, e' \t\r\n') = '') AS n_blank
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, data_type
