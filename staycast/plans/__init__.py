"""Batch jobs and reports. Each takes a SparkSession and the directory of its input tables, and returns a DataFrame.

A job that writes output takes an ``out_dir`` and publishes a new version there (see ``staycast.sources.versions``);
by default it writes to a new directory under ``spark.checkpoint.dir``. A job that applies saved models
takes a ``models_dir``, such as the training output, and by default looks for them in the input directory.
"""
