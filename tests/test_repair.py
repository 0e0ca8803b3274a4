from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hourloom.operators.loads import loads_by_file
from hourloom.plans.repair import repair_loaded_hours
from hourloom.schema import ATTRIBUTES, RAW_SCHEMA
from hourloom.session import fresh_dir

NOON = datetime(2024, 3, 5, 12)
LEDGER = "run_id long, hour_key string, attempt int, started_at timestamp, ended_at timestamp, status string, error_message string"


def path(hour, name):
    return f"landing/yyyy=2024/mm=03/dd=05/hh={hour}/{name}.csv"


def tables(spark):
    """Made-up landing area: hour 10 was loaded once and right, 11 twice, 12 before its last file, 13 never."""
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    files = {path("10", "a"): 0, path("11", "b"): 0, path("12", "c"): 0, path("12", "late"): 30, path("13", "d"): 0}
    listing = spark.createDataFrame([(p, 9, at(m), p) for p, m in files.items()], "path string, size_bytes long, landed_at timestamp, etag string")
    runs = [(1, "10", 20, "SUCCEEDED"), (3, "11", 20, "SUCCEEDED"), (2, "11", 20, "SUCCEEDED"), (4, "12", 20, "SUCCEEDED"), (5, "12", 40, "FAILED")]
    ledger = spark.createDataFrame([(i, f"20240305{h}", 1, at(m), None, s, None) for i, h, m, s in runs], LEDGER)
    rows = [(i, *["1"] * 11, *p[8:].replace("/", "=").split("=")[1:8:2], p) for p in [*files, path("12", "unlisted")] for i in range(3)]
    raw = spark.createDataFrame(rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", source_file string")
    return raw, listing, ledger


def test_each_file_names_its_first_load(spark):
    _, listing, ledger = tables(spark)
    found = {r["path"]: (r["loads"], r["first_run_id"], r["wait_seconds"]) for r in loads_by_file(listing, ledger).collect()}
    assert found == {
        path("10", "a"): (1, 1, 1200.0),
        path("11", "b"): (2, 2, 1200.0),
        path("12", "c"): (1, 4, 1200.0),
        path("12", "late"): (0, None, None),
        path("13", "d"): (0, None, None),
    }


def test_repair_replaces_wrong_hours_only_and_once(spark):
    raw, listing, runs = tables(spark)
    target, ledger = fresh_dir(spark, "target"), fresh_dir(spark, "ledger")
    runs.write.parquet(ledger)
    # What the loads left: hour 10 with a mark of its own, hour 11 twice, hour 12 without two of its files.
    held = [("77", "10", 3), ("1", "11", 6), ("1", "12", 3)]
    written = spark.createDataFrame([(v, h) for v, h, n in held for _ in range(n)], "v string, hh string")
    typed = written.select(
        *[F.col("v").cast("int").alias(c) for c in ATTRIBUTES], F.lit("2024").alias("yyyy"), F.lit("03").alias("mm"), F.lit("05").alias("dd"), "hh"
    )
    typed.write.partitionBy("yyyy", "mm", "dd", "hh").parquet(target)
    repair = lambda: sorted(map(tuple, repair_loaded_hours(spark, raw, listing, ledger, target).collect()))
    assert repair() == [("2024030511", 6, 3, 0, 3), ("2024030512", 3, 9, 6, 0)]
    assert repair() == []
    now = {(r["hh"], r["age"]): r["count"] for r in spark.read.parquet(target).groupBy(F.format_string("%02d", "hh").alias("hh"), "age").count().collect()}
    assert now == {("10", 77): 3, ("11", 1): 3, ("12", 1): 9}
    # A load after the repair doubles the hour again, and the next repair sees it.
    spark.createDataFrame([(9, "2024030511", 2, datetime(2100, 1, 1), None, "SUCCEEDED", None)], LEDGER).write.mode("append").parquet(ledger)
    assert [r[:1] + r[2:] for r in repair()] == [("2024030511", 3, 0, 3)]
