"""Predefined queries over a folder of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to
the session's scratch folder. Queries that can be expressed in SQL are paired with a DuckDB
statement that serves as an independent reference implementation.
"""
