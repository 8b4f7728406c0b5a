"""Predefined queries that run the jobs and reports on a directory of login tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Any output is written
to a new directory under `spark.checkpoint.dir`. Where a result can be expressed in SQL, the `*_sql`
modules provide a DuckDB reference implementation that the tests compare the query against.
"""
