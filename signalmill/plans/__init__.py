"""Batch jobs.

A job is a function ``(spark, data_dir)`` that returns a DataFrame; jobs that write files also take
``out_dir``. A job module's companion ``<module>_sql.py`` defines equivalent DuckDB reference queries,
which the tests use to validate the jobs' results.
"""
