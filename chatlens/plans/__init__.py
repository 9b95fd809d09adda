"""Batch jobs that run on a directory of the service's tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files accept an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains
DuckDB reference queries that the tests use to verify the corresponding job module's results.
"""
