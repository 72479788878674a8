"""Readers and writers: delimited text, JSON lines, Parquet, fixed width, JDBC, catalog."""
