"""Predefined queries over a directory of the shop's raw tables, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have an adjacent ``*_SQL`` constant with a simple DuckDB reference
implementation. It never runs on Spark: it documents the expected result, and tests compare the query against it.
"""
