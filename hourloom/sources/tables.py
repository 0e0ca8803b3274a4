"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICANT_ROWS = "applicant_rows"
LANDING_FILES = "landing_files"
LOAN_APPLICANTS = "loan_applicants"
SCHEDULE_EVENTS = "schedule_events"
INGEST_RUNS = "ingest_runs"
FILE_VENDORS = "file_vendors"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
