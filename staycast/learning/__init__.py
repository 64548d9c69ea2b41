"""Classifier training: MLlib for logistic regression and random forests, and Spark aggregations for boosted trees."""
