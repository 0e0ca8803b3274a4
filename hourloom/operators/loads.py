"""Which loads picked up which landed files, and where the target is wrong because of it.

A load reads the files that its hour's folder holds when it starts. A file that lands
later is missing from the target, and one that two loads read is there twice. Both
follow from the ledger of load attempts. The attempts of an hour meet its files as one
sorted list, so that neither many files nor many attempts multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.hours import key_of_parts
from hourloom.functions.paths import DEFAULT_ROOT
from hourloom.operators.landing import data_files
from hourloom.operators.schedule import SUCCEEDED

#: Status of a ledger entry that replaced all rows of its hour.
REPAIRED = "REPAIRED"


def attempts_by_hour(runs: DataFrame) -> DataFrame:
    """``hour_key``, ``repaired_at`` and ``attempts``: the loads whose rows the target holds, by
    start. What a repair replaced no longer counts; the repair itself counts as one load."""
    wrote = runs.where(F.col("status").isin(SUCCEEDED, REPAIRED))
    hours = wrote.groupBy("hour_key").agg(
        F.array_sort(F.collect_list(F.struct("started_at", "run_id"))).alias("all"),
        F.max(F.when(F.col("status") == REPAIRED, F.col("started_at"))).alias("repaired_at"),
    )
    present = F.filter("all", lambda a: F.col("repaired_at").isNull() | (a["started_at"] >= F.col("repaired_at")))
    return hours.select("hour_key", "repaired_at", present.alias("attempts"))


def picked_up(landed_at: Column | str) -> Column:
    """The ``attempts`` that started after a file had landed, the first one first."""
    landed_at = F.col(landed_at) if isinstance(landed_at, str) else landed_at
    return F.filter("attempts", lambda a: landed_at < a["started_at"])


def loads_by_file(listing: DataFrame, runs: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """For every data file, the load that first picked it up and how many loads did.

    ``wait_seconds`` is the time from landing to that load's start. A file that no load
    picked up has 0 loads and nulls. On equal starts the smallest ``run_id`` is first.
    """
    files = data_files(listing, root).join(attempts_by_hour(runs), "hour_key", "left")
    found = files.withColumn("found", F.coalesce(picked_up("landed_at"), F.array().cast("array<struct<started_at:timestamp,run_id:bigint>>")))
    first = F.try_element_at("found", F.lit(1))
    return found.select(
        "path",
        "hour_key",
        "landed_at",
        F.size("found").cast("long").alias("loads"),
        first["run_id"].alias("first_run_id"),
        first["started_at"].alias("first_started_at"),
        ((F.unix_micros(first["started_at"]) - F.unix_micros("landed_at")) / 1e6).alias("wait_seconds"),
    )


def wrong_hours(rows: DataFrame, listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Loaded hours whose landed rows the target does not hold exactly once.

    ``hour_key``, ``rows_before`` (held now), ``missing_rows`` (landed but never written) and
    ``surplus_rows`` (written beyond the first time). Rows are counted per file before they
    meet listing and ledger. A file that the listing lacks
    counts as never written before the hour's first repair.
    """
    files = rows.groupBy(key_of_parts().alias("hour_key"), F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    known = files.join(listing.select("path", "landed_at"), "path", "left").join(attempts_by_hour(runs), "hour_key")
    times = F.when(F.col("landed_at").isNull(), F.col("repaired_at").isNotNull().cast("int")).otherwise(F.size(picked_up("landed_at")))
    counted = known.select("hour_key", "n", times.cast("long").alias("times"))
    return (
        counted.groupBy("hour_key")
        .agg(
            F.sum(F.col("n") * F.col("times")).alias("rows_before"),
            F.sum(F.when(F.col("times") == 0, F.col("n")).otherwise(0)).alias("missing_rows"),
            F.sum(F.col("n") * F.greatest(F.col("times") - 1, F.lit(0))).alias("surplus_rows"),
        )
        .where("missing_rows > 0 OR surplus_rows > 0")
    )
