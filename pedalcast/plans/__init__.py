"""Batch jobs that build the feature table from the raw sources and report on both.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Its transformations take and return
DataFrames, so they can be reused with other data sources.
"""
