"""Warehouse jobs and reports.

Each is a DataFrame transformation with a ``(spark, data_dir)`` entry point that runs it on a directory of source
tables. Where the result can be expressed in SQL, a DuckDB query serves as the reference for tests.
"""
