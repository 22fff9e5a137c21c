"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and calls library operators or jobs with fixed parameters.
Queries expressible in plain SQL have a DuckDB reference query named ``<QUERY>_SQL`` next to the
function, and the tests compare the two. Queries that run a file job write to a scratch directory.
"""
