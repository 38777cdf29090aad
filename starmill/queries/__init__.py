"""Predefined queries over a dataset: a directory with one Parquet table per input.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables run the
real job in a temporary warehouse, so the dataset is never modified. Each module has a matching
``*_sql`` module with reference DuckDB SQL that the tests compare its results against.
"""
