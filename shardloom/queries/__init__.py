"""Predefined queries over a directory of corpus tables (see ``sources.tables``).

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that run a job write its
output to scratch space and return that output. Constants ending in ``_SQL`` hold the equivalent
DuckDB SQL, which the tests use as an independent reference implementation.
"""
