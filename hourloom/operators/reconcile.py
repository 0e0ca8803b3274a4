"""Reconcile source and target row counts, overall or per hour.

Counts are reduced on each side before the comparison, so the full outer
join only ever sees one row per hour (or one row in total).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.hours import key_of_parts
from hourloom.operators.schedule import SUCCEEDED


def reconcile_counts(
    source: DataFrame, target: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare row counts: source_rows, target_rows, difference and matches.

    With ``by`` the comparison is per group; a group present on one side only
    counts 0 on the other.
    """
    by = list(by)
    s = source.groupBy(*by).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(*by).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = s.join(t, by, "full_outer") if by else s.crossJoin(t)
    return _compare(joined, by)


def _compare(joined: DataFrame, by: Sequence[str]) -> DataFrame:
    src = F.coalesce(F.col("source_rows"), F.lit(0)).cast("long")
    tgt = F.coalesce(F.col("target_rows"), F.lit(0)).cast("long")
    return joined.select(
        *by,
        src.alias("source_rows"),
        tgt.alias("target_rows"),
        (src - tgt).alias("difference"),
        (src == tgt).alias("matches"),
    )


def loaded_rows_by_hour(
    rows: DataFrame, listing: DataFrame, runs: DataFrame
) -> DataFrame:
    """Rows the recorded successful loads would have written, per hour.

    Each successful attempt for hour H writes the rows of H whose file landed
    before the attempt started; two successes write them twice. Rows are
    first reduced to one count per (hour, file), which then meets the few
    attempts of its hour on an equi-join.
    """
    per_file = rows.groupBy(
        key_of_parts().alias("hour_key"), F.col("source_file").alias("path")
    ).agg(F.count(F.lit(1)).alias("n"))
    landed = per_file.join(listing.select("path", "landed_at"), "path")
    attempts = runs.where(F.col("status") == F.lit(SUCCEEDED)).select(
        "hour_key", "started_at"
    )
    written = landed.join(attempts, "hour_key").where(
        F.col("landed_at") < F.col("started_at")
    )
    return written.groupBy("hour_key").agg(F.sum("n").alias("target_rows"))


def reconcile_counts_by_hour(
    rows: DataFrame, listing: DataFrame, runs: DataFrame
) -> DataFrame:
    """Per hour: landed rows against the rows the recorded loads wrote.

    Hours with landed rows or a successful attempt appear; late files show as
    a positive difference and repeated loads as a negative one.
    """
    source = rows.groupBy(key_of_parts().alias("hour_key")).agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    succeeded = (
        runs.where(F.col("status") == F.lit(SUCCEEDED)).select("hour_key").distinct()
    )
    target = succeeded.join(loaded_rows_by_hour(rows, listing, runs), "hour_key", "left")
    joined = source.join(target, "hour_key", "full_outer")
    return _compare(joined, ["hour_key"])
