SELECT customer_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    (1 + 2 * label)::DOUBLE AS positive_weight
FROM $account_inputs
