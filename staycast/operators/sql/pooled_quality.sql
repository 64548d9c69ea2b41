-- Counts and metrics of each model over all its held-out scores.
WITH scores AS (SELECT *, 0 AS slice FROM $held_out_scores)
SELECT * FROM $score_quality
