"""The landing area: object inventory, stray objects, empty, resent and late files.

The object listing has one row per stored object; landed rows carry the path
of their file. Rows are first reduced to one count per file with a partially
aggregated ``groupBy``, so the large table meets the listing as a table about
a hundred times smaller, on the equi-join key ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.paths import (
    DEFAULT_ROOT,
    file_name,
    is_data_file,
    is_placeholder,
    path_hour_key,
    stray_reason,
)
from hourloom.operators.schedule import SUCCEEDED


def file_inventory(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Objects other than folder placeholders, with base name, hour and size.

    The hour key is null for objects outside a valid hour folder.
    """
    return listing.where(~is_placeholder("path")).select(
        "path",
        file_name("path").alias("file_name"),
        path_hour_key("path", root).alias("hour_key"),
        "size_bytes",
        "landed_at",
    )


def data_files(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Loadable CSV files directly in valid hour folders, with their hour key."""
    return listing.where(is_data_file("path", root)).withColumn(
        "hour_key", path_hour_key("path", root)
    )


def stray_objects(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Objects that are not loadable data files, with the reason why."""
    return (
        listing.select("path", "size_bytes", stray_reason("path", root).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rows_per_file(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Landed rows per source file, repeats included."""
    return rows.groupBy(F.col(file_col).alias("path")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def header_only_files(
    listing: DataFrame, rows: DataFrame, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Data files that no landed row came from: a header and nothing else."""
    files_with_rows = rows.select(F.col("source_file").alias("path")).distinct()
    return data_files(listing, root).join(files_with_rows, "path", "left_anti").select(
        "path", "hour_key", "size_bytes", "landed_at"
    )


def redelivered_files(
    listing: DataFrame, rows: DataFrame, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Content delivered more than once under different names (equal etags).

    The first copy is the one that landed first (smallest path on ties);
    ``rows_per_copy`` counts the landed rows of that first copy.
    """
    files = data_files(listing, root)
    groups = (
        files.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("path", F.struct("landed_at", "path")).alias("first_path"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )
    counts = rows_per_file(rows).withColumnRenamed("path", "first_path")
    return groups.join(counts, "first_path", "left").select(
        "etag",
        "copies",
        "first_path",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_per_copy"),
    )


def late_files_after_load(
    listing: DataFrame, rows: DataFrame, runs: DataFrame, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Data files that landed after their hour's last successful load started.

    No batch load picked up their rows. Hours never loaded are left out;
    ``rows`` is 0 for a header-only file.
    """
    loaded = (
        runs.where(F.col("status") == F.lit(SUCCEEDED))
        .groupBy("hour_key")
        .agg(F.max("started_at").alias("loaded_at"))
    )
    late = (
        data_files(listing, root)
        .join(loaded, "hour_key")
        .where(F.col("landed_at") > F.col("loaded_at"))
    )
    return late.join(rows_per_file(rows), "path", "left").select(
        "path",
        "hour_key",
        "landed_at",
        "loaded_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
