"""Jobs grouped by domain.

Each package contains jobs that take DataFrames, paths and parameters, and a ``queries`` module that runs them
on a directory of Parquet tables. A package's ``sql`` directory holds equivalent DuckDB queries for the tests.
"""
