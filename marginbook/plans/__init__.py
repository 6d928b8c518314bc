"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query calls a job or an operator with the dates in ``plans.defaults``. Jobs write to a new
directory under ``spark.checkpoint.dir``. For other dates or a persistent output path, call the job
directly.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them; see
``plans.sql``.
"""
