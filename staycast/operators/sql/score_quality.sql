-- Counts and metrics of `scores` per model and `slice`. The AUC follows from the mid-ranks of the customers who left.
WITH ranked AS (
    SELECT *, probability > 0.5 AS predicted,
        rank() OVER (PARTITION BY model_name, slice ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, slice, probability) - 1) / 2 AS mid_rank
    FROM scores
),
counts AS (
    SELECT model_name, slice, count(*) AS n_scored, sum(label * mid_rank) AS rank_sum,
        count(*) FILTER (label = 0 AND NOT predicted) AS tn, count(*) FILTER (label = 0 AND predicted) AS fp,
        count(*) FILTER (label = 1 AND NOT predicted) AS fn, count(*) FILTER (label = 1 AND predicted) AS tp
    FROM ranked
    GROUP BY ALL
)
SELECT *, (tn + tp) / n_scored AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
FROM counts
