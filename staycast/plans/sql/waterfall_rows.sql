WITH placed AS (
    SELECT *, least(row_number() OVER (PARTITION BY explanation_id ORDER BY abs(phi) DESC, feature), 15)::INT AS step_no
    FROM $counted_terms
)
SELECT explanation_id, step_no, model_name, customer_id,
    CASE count(*) WHEN 1 THEN min(feature) ELSE count(*) || ' other features' END AS feature, sum(phi) AS phi,
    base_value + sum(sum(phi)) OVER (PARTITION BY explanation_id ORDER BY step_no DESC) AS running_total
FROM placed
GROUP BY explanation_id, step_no, model_name, customer_id, base_value
