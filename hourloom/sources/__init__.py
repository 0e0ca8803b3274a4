"""Readers and writers: landed CSV files, catalog tables, JDBC, hour-partitioned Parquet."""
