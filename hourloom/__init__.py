"""hourloom: hourly ingestion, profiling, quality checks and imputation on Spark.

Packages:

- ``functions``: column expressions (value conversion, hour keys, paths).
- ``operators``: DataFrame operators (cleaning, profiling, quality, imputation,
  hour bookkeeping, landing checks, reconciliation).
- ``sources``: readers and writers (landed CSV, catalog tables, JDBC,
  hour-partitioned Parquet, object listings).
- ``plans``: jobs that read named tables from a data folder and run the
  operators end to end, including the hourly load and the backlog catch-up.
- ``streaming``: Structured Streaming loads and running profiles.
"""

__version__ = "0.1.0"
