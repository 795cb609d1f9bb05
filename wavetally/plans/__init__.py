"""Batch jobs, grouped by domain.

Jobs take DataFrames and parameters. Each domain's `queries` module applies them to the tables in a
data directory, through functions that take `(spark, data_dir)`.
"""
