"""Predefined queries that run each job and report against a snapshot of the input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables use an isolated scratch
workspace, so a query never modifies a deployment. Where a result can be specified exactly, equivalent DuckDB
SQL is defined next to the query, and the tests use it as the reference.
"""
