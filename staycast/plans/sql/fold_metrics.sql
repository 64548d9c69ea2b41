WITH scores AS (SELECT *, fold AS slice FROM $held_out_scores)
SELECT model_name, slice AS fold, n_scored, accuracy, precision, recall, f1, auc FROM $score_quality
