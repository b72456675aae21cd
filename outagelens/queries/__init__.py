"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where a plain SQL equivalent exists, it is stored alongside the query.
"""
