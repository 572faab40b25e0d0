"""Structured Streaming jobs.

They are called like the batch jobs. Each processes the files that have arrived since its last run
with the same ``store_dir``, updates its table and returns it. With an ``interval`` such as
``"1 minute"`` it keeps running instead, until its query is stopped.

Late-arriving rows must never be dropped, so no job sets a watermark.
"""
