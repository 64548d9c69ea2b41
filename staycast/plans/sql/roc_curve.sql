WITH points AS (
    SELECT DISTINCT model_name, probability AS threshold,
        count(*) FILTER (label = 1) OVER at_least AS tp, count(*) FILTER (label = 0) OVER at_least AS fp
    FROM $held_out_scores
    WINDOW at_least AS (PARTITION BY model_name ORDER BY probability DESC)
)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision
FROM points
