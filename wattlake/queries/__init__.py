"""Predefined queries that run the library against a directory of datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new scratch
directory. A sibling ``*_sql`` module provides the equivalent DuckDB SQL wherever the query can be expressed in SQL.
"""
