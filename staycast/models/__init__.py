"""Fitted preprocessors and classifiers, including their persistence and scoring in Spark."""
