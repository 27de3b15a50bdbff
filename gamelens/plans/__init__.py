"""Whole queries: each reads the tables it needs from a folder and returns one
result DataFrame. Functions take ``(spark, data_dir)``; some also take the
query's parameters with their usual defaults.

Where a query's result can be stated in plain SQL, the module keeps that SQL
beside the query as a ``*_SQL`` constant. It runs in DuckDB over the same
tables (registered as views under their table names) and is the independent
statement the test suite compares the Spark job with.
"""
