WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (customer_id, senior_citizen, tenure, monthly_charges, total_charges) FROM accounts)
    ON COLUMNS(*) INTO NAME column_name VALUE cell_value
)
SELECT column_name, cell_value, count(*) AS n_accounts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_value)::INT AS frequency_rank
FROM cells
GROUP BY column_name, cell_value
