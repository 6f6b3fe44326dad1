"""Jobs and reports, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet`` and is treated as read-only. Jobs that
persist output write it to a new scratch directory and return the data read back from there. The
``*_sql`` modules define equivalent DuckDB reference queries, and the tests compare the results.
"""
