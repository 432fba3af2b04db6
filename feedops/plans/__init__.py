"""Batch jobs, one module per subject area.

A job is a function that takes `(spark, tables_dir)` and returns a DataFrame. Jobs that write data also take an
output directory, `store`. Each `<subject>_sql.py` module defines the expected results in DuckDB SQL for the tests.
"""
