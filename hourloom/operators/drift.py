"""How far the distribution of values moves from one week to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.values import numeric_text
from hourloom.operators.stats import monotone_bucket
from hourloom.schema import ATTRIBUTES, SOURCE_FILE


def weekly_drift(values: DataFrame, keys: Sequence[str], week: str = "week", value: str = "value") -> DataFrame:
    """Per group and week, the two-sample Kolmogorov-Smirnov distance to the week before.

    ``values`` holds one row per value, with the Monday of its week. A group's row says how
    many values both weeks have (``value_count, previous_count``) and by how much their
    shares of values up to some x differ at most (``distance``, 0 to 1). Equal values count
    together. Weeks without values, or after a week without any, give no row. Null keys form
    groups of their own.

    Values are counted before anything is sorted. The running shares are then made in two
    steps, over buckets of neighbouring values and inside each of them, so that a group with
    a large part of all values is sorted by many tasks.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, week, value).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col(week).alias("week"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.date_add(week, 7).alias("week"), none.alias("now"), F.col("n").alias("before")),
    )
    pairs = counts.select(*keys, F.col(value).alias("v"), F.explode(roles).alias("r")).select(*keys, "r.*", "v")
    pairs = pairs.groupBy(*keys, "week", "v").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    pairs = pairs.withColumn("bucket", F.coalesce(monotone_bucket("v"), F.lit(0)))

    group = [*keys, "week"]
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = pairs.groupBy(*group, "bucket").agg(F.sum("now").alias("b_now"), F.sum("before").alias("b_before"))
    for name in ("now", "before"):
        buckets = buckets.withColumns(
            {
                f"{name}_start": F.sum(f"b_{name}").over(upto(Window.partitionBy(*group).orderBy("bucket"))) - F.col(f"b_{name}"),
                f"{name}_total": F.sum(f"b_{name}").over(Window.partitionBy(*group)),
            }
        )
    buckets = buckets.where("now_total > 0 AND before_total > 0")
    same = F.lit(True)
    for c in (*group, "bucket"):
        buckets = buckets.withColumnRenamed(c, f"its_{c}")
        same = same & F.col(c).eqNullSafe(F.col(f"its_{c}"))
    joined = pairs.join(buckets, same)

    def share(name: str) -> Column:
        inside = F.sum(name).over(upto(Window.partitionBy(*group, "bucket").orderBy("v")))
        return (F.col(f"{name}_start") + inside) / F.col(f"{name}_total")

    shares = joined.withColumn("distance", F.abs(share("now") - share("before")))
    return shares.groupBy(*group).agg(
        F.first("now_total").alias("value_count"), F.first("before_total").alias("previous_count"), F.max("distance").alias("distance")
    )


def vendor_drift(rows: DataFrame, vendors: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """``weekly_drift`` of each vendor's attributes: ``vendor, week, column_name`` and the counts
    and distance. Only texts that are finite numbers count. Rows belong to the week of their
    folder's date; those of files without a known vendor form one group."""
    named = vendors.select(F.col("path").alias(SOURCE_FILE), "vendor")
    day = F.expr("try_cast(concat_ws('-', yyyy, mm, dd) AS DATE)")
    week = F.date_trunc("week", day).cast("date")
    # The texts of all columns pass through one conversion: eleven together are too large to compile.
    # It stands in an array of one, so that the filter behind it uses its result and does not repeat it.
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])
    cells = rows.join(named, SOURCE_FILE, "left").select("vendor", week.alias("week"), F.explode(texts).alias("x"))
    number = numeric_text("x.text").try_cast("double")
    values = cells.select("vendor", "week", "x.column_name", F.explode(F.array(number)).alias("value")).where(F.abs("value") < float("inf"))
    return weekly_drift(values.where("week IS NOT NULL"), ["vendor", "column_name"]).select(
        "vendor", "week", "column_name", "value_count", "previous_count", "distance"
    )
