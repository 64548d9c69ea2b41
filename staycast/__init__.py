"""Churn prediction on Spark: preparation, training, evaluation, explanation and scoring."""

__version__ = "0.1.0"
