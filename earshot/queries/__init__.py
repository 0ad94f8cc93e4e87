"""Predefined queries over a directory of collected tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Other parameters default to example values for the March
2025 dataset. Queries that write data use a new lake in the shared scratch directory, never ``data_dir``.
Each module has a matching ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
