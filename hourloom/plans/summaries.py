"""Keep a stored summary of every landing hour up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.operators.spans import SUMMARY_SCHEMA, summarize_hours
from hourloom.schema import HOUR_PARTS
from hourloom.sources.parquet import partitioned_read, partitioned_write


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored under ``path``."""
    return partitioned_read(spark, path, SUMMARY_SCHEMA)


def renew_summaries(rows: DataFrame, path: str) -> DataFrame:
    """Summarise the hours of ``rows`` that are new or have got more rows since they were stored.

    Landed files are never changed, so an hour's number of rows tells whether files came late.
    Only such hours are read and replaced. Returns them, one row each (``yyyy, mm, dd, hh``).
    """
    spark = rows.sparkSession
    # Appending nothing makes the folder when there is none yet.
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("append").parquet(path)
    known = read_summaries(spark, path).select(*HOUR_PARTS, "hour_rows").distinct()
    landed = rows.groupBy(*HOUR_PARTS).agg(F.count(F.lit(1)).alias("hour_rows"))
    stale = landed.join(known, [*HOUR_PARTS, "hour_rows"], "left_anti").select(*HOUR_PARTS).checkpoint()
    # One row per hour is small enough to send to every task, however many rows have landed.
    partitioned_write(summarize_hours(rows.join(F.broadcast(stale), [*HOUR_PARTS], "left_semi")), path)
    return stale
