WITH deciles AS (
    SELECT model_name, n_churned, unnest(range(1, 11))::INT AS decile, n_churned + n_stayed AS n_scored FROM $roc_auc
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability DESC) - 1 AS n_ahead,
        count(*) OVER (PARTITION BY model_name, probability) AS n_tied
    FROM $held_out_scores
),
called AS (
    SELECT *, decile * n_scored / 10 AS n_called FROM placed JOIN deciles USING (model_name) WHERE n_ahead < n_called
)
SELECT model_name, decile, min(probability) AS threshold, n_called,
    sum(label * least((n_called - n_ahead) / n_tied, 1)) AS n_reached,
    n_reached / nullif(n_churned, 0) AS share_reached, share_reached / (decile / 10) AS lift
FROM called
GROUP BY model_name, decile, n_called, n_churned
