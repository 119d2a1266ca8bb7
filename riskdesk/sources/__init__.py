"""Readers and writers: Parquet tables, CSV, JDBC, keyed stores and JSON requests."""
