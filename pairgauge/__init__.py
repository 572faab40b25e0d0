"""Measure, model and report record linkage quality with Spark.

``plans`` and ``streaming`` contain the jobs, ``operators`` the DataFrame transformations they use,
``functions`` the column expressions, and ``sources`` all I/O.
"""
