"""Predefined queries over a data directory.

Every query takes `(spark, data_dir)` and returns a DataFrame; additional arguments are optional.
Queries that store or publish data write to scratch space unless a directory is provided.

A constant named after a query, such as `TOOL_ROLLUP_SQL`, holds the equivalent DuckDB SQL.
This SQL is the reference implementation that the tests compare the query's results against.
"""
