"""Predefined queries. Each takes `(spark, data_dir)`, reads tables from that directory and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir` and return the data read back from
it. Where a query can be expressed in plain SQL, the adjacent `<QUERY>_SQL` constant provides a DuckDB
reference implementation. It is not designed to scale; the tests use it to verify the query's results.
"""
