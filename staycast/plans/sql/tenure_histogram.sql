WITH tenures AS (SELECT label, tenure::DOUBLE AS tenure FROM $account_inputs WHERE tenure IS NOT NULL),
span AS (
    SELECT 0.5 * (min(tenure) = max(tenure))::INT AS margin, min(tenure) - margin AS low, max(tenure) + margin AS high
    FROM tenures HAVING count(*) > 0
),
bins AS (SELECT *, unnest([0, 1]) AS label FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM span))
SELECT bins.label, bin_no, low + (high - low) * bin_no / 30 AS bin_low,
    low + (high - low) * (bin_no + 1) / 30 AS bin_high, count(tenure) AS n_accounts
FROM bins LEFT JOIN tenures
    ON bins.label = tenures.label
    AND 30 * (tenure - low) >= (high - low) * bin_no
    AND (30 * (tenure - low) < (high - low) * (bin_no + 1) OR bin_no = 29)
GROUP BY ALL
