SELECT model_name, fn + tp AS n_churned, tn + fp AS n_stayed, auc FROM $pooled_quality
