"""Named jobs.  Each takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
input tables as ``<name>.parquet`` and returns the result DataFrame.  Where a job
has an exact SQL statement of its result, the statement sits beside it as a
``*_SQL`` constant (DuckDB dialect, tables as views under their names)."""
