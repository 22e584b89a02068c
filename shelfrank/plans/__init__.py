"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query composes jobs and operators with their default settings. Any output is written to a new
directory under ``spark.checkpoint.dir``; the input tables are read-only. Each module's ``*_sql``
counterpart provides equivalent DuckDB reference queries where the results can be expressed in SQL.
"""
