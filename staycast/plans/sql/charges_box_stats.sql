WITH charges AS (SELECT label, monthly_charges AS charge FROM $account_inputs WHERE monthly_charges IS NOT NULL),
boxes AS (
    SELECT label, quantile_cont(charge, 0.25) AS q1, median(charge) AS median, quantile_cont(charge, 0.75) AS q3
    FROM charges GROUP BY label
),
judged AS (
    SELECT *, greatest(q1 - charge, charge - q3) > 1.5 * (q3 - q1) + 1e-6 AS is_outlier
    FROM charges JOIN boxes USING (label)
)
SELECT label, count(*) AS n_values, q1, median, q3,
    least(min(charge) FILTER (NOT is_outlier), q1) AS whisker_low,
    greatest(max(charge) FILTER (NOT is_outlier), q3) AS whisker_high,
    count(*) FILTER (is_outlier) AS n_outliers
FROM judged
GROUP BY label, q1, median, q3
