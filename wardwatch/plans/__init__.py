"""Batch jobs and reports.

There are three kinds of function. Transformations take DataFrames and compute a result. Jobs take a
``Deployment`` and read and write its tables. Entry points take ``(spark, data_dir)`` and run a
transformation or job on the tables in a directory without modifying them; any output is written to a
new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides the equivalent DuckDB queries for the corresponding Spark module.
"""
