"""Predefined queries over a directory of the marketplace's Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The matching `*_sql` module provides
reference implementations in DuckDB SQL, and the tests compare the results.
"""
