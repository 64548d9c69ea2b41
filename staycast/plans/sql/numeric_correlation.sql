WITH names AS (SELECT ['senior_citizen', 'tenure', 'monthly_charges'] AS all_names),
pairs AS (SELECT column_a, unnest(all_names) AS column_b FROM (SELECT *, unnest(all_names) AS column_a FROM names)),
cells AS (
    SELECT customer_id, name, value
    FROM (UNPIVOT $account_inputs ON senior_citizen, tenure, monthly_charges)
),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
        if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (customer_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM pairs LEFT JOIN measured USING (column_a, column_b)
