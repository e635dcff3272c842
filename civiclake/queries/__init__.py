"""Predefined queries over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to a new scratch
folder and return the data read back. The ``*_sql`` modules define the equivalent DuckDB SQL used by the tests.
"""
