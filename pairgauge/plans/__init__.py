"""Batch jobs, grouped by subject area.

Every job has the signature ``job(spark, data, ...)`` and returns a DataFrame. ``data`` is a
directory of Parquet tables or a ``Source``. Jobs that persist data also take ``store_dir``. Where
possible, an equivalent DuckDB query is stored alongside the job, and the tests use it as a
reference.
"""
