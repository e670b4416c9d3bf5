"""Batch jobs. Each public job takes ``(spark, base_dir)`` and returns a DataFrame."""
