"""Jobs and named queries over a folder of tables (``<dir>/<table>.parquet``).

Each query function takes ``(spark, table_dir)`` and returns a DataFrame. Where a query's result can
be stated in SQL, the module holds that SQL as a constant (DuckDB dialect, tables registered as views
under their own names); the tests compare the Spark result with it.
"""
