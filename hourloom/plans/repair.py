"""Bring a loaded target back in line with the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.hours import key_of_parts
from hourloom.operators.loads import REPAIRED, wrong_hours
from hourloom.plans.ingest import typed_rows
from hourloom.sources.parquet import partitioned_read, partitioned_write


def repair_loaded_hours(spark: SparkSession, rows: DataFrame, listing: DataFrame, ledger: str, target: str) -> DataFrame:
    """Replace the target's rows of every hour that loads wrote twice or left incomplete.

    ``ledger`` is the Parquet folder of load attempts and ``target`` the table partitioned by
    hour. Each wrong hour is rewritten from its landed rows, all other hours stay as they
    are, and the ledger then gets an entry for every repaired hour, so a second repair finds
    nothing to do. If a repair stops halfway, the next one repeats it with the same result.
    Read ``rows`` and ``listing`` anew for each repair: it answers for files that landed before it.

    Returns one row per repaired hour: ``hour_key, rows_before, rows_after, missing_rows,
    surplus_rows``; ``rows_after`` is counted in the repaired target.
    """
    started = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    wrong = wrong_hours(rows, listing, spark.read.parquet(ledger)).checkpoint()
    of_wrong_hours = lambda table: table.join(wrong.select("hour_key"), key_of_parts() == F.col("hour_key"), "left_semi")
    if not wrong.isEmpty():
        partitioned_write(typed_rows(of_wrong_hours(rows), keep_hour=True), target)
        entries = wrong.select("hour_key", F.lit(REPAIRED).alias("status"), F.lit(started).alias("started_at"))
        schema = spark.read.parquet(ledger).schema
        made = [(F.col(f.name) if f.name in entries.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        entries.select(*made).coalesce(1).write.mode("append").parquet(ledger)
    after = of_wrong_hours(partitioned_read(spark, target)).groupBy(key_of_parts().alias("hour_key")).agg(F.count(F.lit(1)).alias("rows_after"))
    return wrong.join(after, "hour_key", "left").select(
        "hour_key", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "missing_rows", "surplus_rows"
    )
