"""Batch jobs over the named tables.

Each job takes ``(spark, data_dir)`` and returns its main result. A job that also produces reports
or files takes ``out_dir`` and writes them there, defaulting to a new directory in the shared
workspace. A constant ending in ``_SQL`` is the DuckDB reference query for the job above it, and
the tests check that both return the same result.
"""
