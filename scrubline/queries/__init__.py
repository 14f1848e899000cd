"""Predefined queries that run the jobs and reports against a warehouse directory.

Each query is a function ``(spark, tables_dir) -> DataFrame`` with a fixed criteria list and limits.
Queries read full tables and never modify the warehouse; job output goes to scratch space. Where a
query can be expressed in plain SQL, ``sql/`` contains the equivalent DuckDB statement.
"""
