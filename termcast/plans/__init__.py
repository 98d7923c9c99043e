"""Batch jobs. Each takes `(spark, data_dir, work_dir=None)` and returns its result as a DataFrame.

Jobs that can be expressed in SQL have a DuckDB reference query of the same name alongside them; the tests check
that both produce the same result.
"""
