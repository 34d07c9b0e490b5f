"""Predefined reports and jobs for the shop database.

Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. The input is
never modified: jobs run on a working copy and read their results from it. Each module has a `_sql`
counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""
