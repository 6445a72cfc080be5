"""Ready-to-run queries.

Each function takes a Spark session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns the query's DataFrame
without running it. Where a query's result can be stated in plain SQL, a
``*_SQL`` constant beside it holds that statement (DuckDB dialect, tables
registered as views under their names); the tests compare the two.
"""
