"""Hour bookkeeping: which hours are due, queued, loaded, pending or stuck.

The scheduler, queue and lock of an hourly ingest are restated as joins and
aggregates over three small operational tables (trigger events, load
attempts, object listing) and the large landed-row table. Every hour-level
result is keyed by the text hour key ``YYYYMMDDHH``, so all joins are
equi-joins on that key, and landed rows are reduced to one row per hour by a
partially aggregated ``groupBy`` before they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.functions.hours import (
    SECONDS_PER_HOUR,
    epoch_hour_key,
    hour_key,
    hour_start,
    key_epoch,
    key_is_valid,
    key_of_parts,
)
from hourloom.functions.paths import hour_folder_key, is_data_file, path_hour_key

SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"


def hour_span(spark: SparkSession, start_key: str, end_key: str) -> DataFrame:
    """Every hour from ``start_key`` to ``end_key`` inclusive: hour_key, hour_start.

    Generated with ``spark.range`` over epoch seconds, so even a span of
    years never passes through the driver.
    """
    start, end = key_epoch(start_key), key_epoch(end_key)
    return spark.range(start, end + 1, SECONDS_PER_HOUR).select(
        epoch_hour_key(F.col("id")).alias("hour_key"),
        F.timestamp_seconds(F.col("id")).alias("hour_start"),
    )


def rows_per_hour(rows: DataFrame) -> DataFrame:
    """Landed rows per folder hour ``yyyy||mm||dd||hh``, repeats included."""
    return rows.groupBy(key_of_parts().alias("hour_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def hourly_slots(rows: DataFrame, span: DataFrame) -> DataFrame:
    """Row counts per one-hour slot, including slots without rows.

    Slots are the span plus any other valid hour holding rows; rows whose
    folder values name no valid hour are left out.
    """
    counts = rows_per_hour(rows).where(key_is_valid("hour_key"))
    slots = span.select("hour_key").unionByName(counts.select("hour_key")).distinct()
    return slots.join(counts, "hour_key", "left").select(
        hour_start("hour_key").alias("hour_start"),
        "hour_key",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def objects_per_hour(listing: DataFrame, root: str = "landing") -> DataFrame:
    """Hours whose folder holds at least one object strictly under it."""
    return (
        listing.select(hour_folder_key("path", root).alias("hour_key"))
        .where(F.col("hour_key").isNotNull())
        .distinct()
        .withColumn("_has_objects", F.lit(True))
    )


def hour_status(
    rows: DataFrame, listing: DataFrame, span: DataFrame, root: str = "landing"
) -> DataFrame:
    """Class each hour as ``ready`` (rows), ``empty`` (objects, no rows) or ``missing``.

    Hours are the span plus any other hour holding rows.
    """
    counts = rows_per_hour(rows)
    hours = span.select("hour_key").unionByName(counts.select("hour_key")).distinct()
    objects = objects_per_hour(listing, root)
    joined = hours.join(counts, "hour_key", "left").join(objects, "hour_key", "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select(
        "hour_key",
        n.alias("rows"),
        F.when(n > 0, F.lit("ready"))
        .when(F.col("_has_objects"), F.lit("empty"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )


def queued_hours(events: DataFrame, time_col: str = "event_time", lag_hours: int = 0) -> DataFrame:
    """Distinct hour keys the trigger events ask to load; unparsable times give none."""
    return (
        events.select(hour_key(time_col, lag_hours).alias("hour_key"))
        .where(F.col("hour_key").isNotNull())
        .distinct()
    )


def hour_marker_queue(events: DataFrame, lag_hours: int = 0) -> DataFrame:
    """One queue marker per hour key, with its events and first delivery time."""
    return (
        events.select(hour_key("event_time", lag_hours).alias("hour_key"), "delivered_at")
        .where(F.col("hour_key").isNotNull())
        .groupBy("hour_key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )


def hours_with_status(runs: DataFrame, status: str) -> DataFrame:
    """Distinct hour keys with at least one attempt in the given status."""
    return runs.where(F.col("status") == F.lit(status)).select("hour_key").distinct()


def pending_hours(queued: DataFrame, runs: DataFrame) -> DataFrame:
    """Queued hours without a successful load attempt."""
    return queued.join(hours_with_status(runs, SUCCEEDED), "hour_key", "left_anti")


def oldest_pending(pending: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest pending hour keys, numbered from 1 as ``position``.

    A top-k: each task keeps its ``n`` smallest keys, then the ``n`` survivors
    are numbered.
    """
    top = pending.orderBy("hour_key").limit(n)
    return top.select(
        "hour_key",
        F.row_number().over(Window.orderBy("hour_key")).cast("int").alias("position"),
    )


def next_hour_to_load(queued: DataFrame, runs: DataFrame) -> DataFrame:
    """The smallest queued hour that is neither loaded nor being loaded, if any."""
    done = hours_with_status(runs, SUCCEEDED)
    busy = hours_with_status(runs, RUNNING)
    free = queued.join(done, "hour_key", "left_anti").join(busy, "hour_key", "left_anti")
    return free.agg(F.min("hour_key").alias("hour_key")).where(
        F.col("hour_key").isNotNull()
    )


def missed_triggers(span: DataFrame, queued: DataFrame) -> DataFrame:
    """Hours of the span for which no trigger queued a marker."""
    return span.join(queued, "hour_key", "left_anti").select("hour_key", "hour_start")


def unqueued_hours(rows: DataFrame, queued: DataFrame) -> DataFrame:
    """Hours holding landed rows that no trigger queued, with their row counts."""
    return rows_per_hour(rows).join(queued, "hour_key", "left_anti").select(
        "hour_key", F.col("rows").cast("long").alias("rows")
    )


def _latest(cols):
    """Ordering of attempts: largest attempt number, then latest start, then id."""
    return F.struct(*[F.col(c) for c in cols])


def run_status_by_hour(runs: DataFrame) -> DataFrame:
    """Per hour: attempts, final status, success, first start, last end, busy time."""
    latest = _latest(["attempt", "started_at", "run_id"])
    busy = F.when(
        F.col("ended_at").isNotNull() & F.col("started_at").isNotNull(),
        (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6),
    )
    return runs.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest).alias("final_status"),
        F.bool_or(F.col("status") == F.lit(SUCCEEDED)).alias("succeeded"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
        F.coalesce(F.sum(busy), F.lit(0.0)).cast("double").alias("busy_seconds"),
    )


def failed_hours(runs: DataFrame) -> DataFrame:
    """Hours whose attempts all ended without success and none is running.

    Reports the attempts and the status and error text of the last attempt,
    so the hour can be queued again.
    """
    latest = _latest(["attempt", "started_at", "run_id"])
    per_hour = runs.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status").isin(SUCCEEDED, RUNNING)).alias("_blocked"),
        F.max_by(F.struct("status", "error_message"), latest).alias("_last"),
    )
    return per_hour.where(~F.col("_blocked")).select(
        "hour_key",
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.error_message").alias("last_error"),
    )


def hours_loaded_twice(runs: DataFrame) -> DataFrame:
    """Hours with at least two successful attempts, whose rows were appended twice."""
    ok = runs.where(F.col("status") == F.lit(SUCCEEDED))
    return (
        ok.groupBy("hour_key")
        .agg(
            F.count(F.lit(1)).alias("successes"),
            F.min("started_at").alias("first_success_at"),
            F.max("started_at").alias("last_success_at"),
        )
        .where(F.col("successes") >= 2)
    )


def load_latency(events: DataFrame, runs: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Per queued hour: when it was triggered, first loaded and last landed, and the delays.

    Delays are seconds after the earliest trigger's delivery, negative when earlier,
    and null when the hour has no successful load or no data file.
    """
    triggered = (
        events.select(hour_key("event_time").alias("hour_key"), "delivered_at")
        .where(F.col("hour_key").isNotNull())
        .groupBy("hour_key")
        .agg(F.min("delivered_at").alias("triggered_at"))
    )
    loaded = (
        runs.where(F.col("status") == "SUCCEEDED")
        .groupBy("hour_key")
        .agg(F.min("ended_at").alias("first_loaded_at"))
    )
    landed = (
        files.where(is_data_file("path", root))
        .groupBy(path_hour_key("path", root).alias("hour_key"))
        .agg(F.max("landed_at").alias("last_landed_at"))
    )

    def delay(to: str) -> Column:
        return (F.unix_micros(to) - F.unix_micros("triggered_at")) / F.lit(1e6)

    return (
        triggered.join(loaded, "hour_key", "left")
        .join(landed, "hour_key", "left")
        .select(
            "hour_key", "triggered_at", "first_loaded_at", "last_landed_at",
            delay("first_loaded_at").alias("load_delay_seconds"),
            delay("last_landed_at").alias("landing_delay_seconds"),
        )
    )
