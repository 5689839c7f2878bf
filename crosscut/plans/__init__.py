"""Predefined jobs. Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.

A job module's companion ``<module>_sql`` contains independent DuckDB reference queries used by the tests.
"""
