"""Predefined jobs over a directory of subscriber churn tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any output is written
to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference
queries that the tests use to verify the results independently.
"""
