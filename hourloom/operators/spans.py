"""Quantiles of any span of hours, merged from one small summary per hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.values import to_target
from hourloom.schema import ATTRIBUTES, HOUR_PARTS

# Keeps ranks within 0.3 % (99 % of the time) after any number of merges; 1 % is over three times that.
SKETCH_SIZE = 1024

SUMMARY_SCHEMA = "column_name string, hour_rows long, value_count long, minimum double, maximum double, summary binary, " + ", ".join(
    f"{p} string" for p in HOUR_PARTS
)


def summarize_hours(rows: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per hour and column: the number of landed rows and of values, the smallest and
    largest value, and a mergeable sketch of all of them. Texts that are no finite numbers are
    left out; a column without values has a null minimum and maximum."""
    numbers = rows.select(*HOUR_PARTS, *[to_target(c, T.DoubleType()).alias(c) for c in columns])
    parts = {"value_count": F.count, "minimum": F.min, "maximum": F.max, "summary": lambda c: F.kll_sketch_agg_double(c, SKETCH_SIZE)}
    made = [F.struct(F.lit(c).alias("column_name"), *[use(F.col(c)).alias(n) for n, use in parts.items()]).alias(c) for c in columns]
    hours = numbers.groupBy(*HOUR_PARTS).agg(F.count(F.lit(1)).alias("hour_rows"), *made)
    return hours.select("hour_rows", F.explode(F.array(*columns)).alias("s"), *HOUR_PARTS).select(
        "s.column_name", "hour_rows", "s.value_count", "s.minimum", "s.maximum", "s.summary", *HOUR_PARTS
    )


def span_quantiles(summaries: DataFrame, spans: Column) -> DataFrame:
    """``span, column_name, value_count, minimum, p25, p50, p75, maximum`` from hourly summaries.

    ``spans`` is an array of the names of all spans that an hour belongs to. Count, minimum and
    maximum are exact; a quantile is a value of the span whose rank is off by 1 % at most. Spans
    without any value of a column have no row for it.
    """
    each = summaries.where("value_count > 0").withColumn("span", F.explode(spans))
    merged = each.groupBy("span", "column_name").agg(
        F.sum("value_count").alias("value_count"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(n) for n, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))]
    return merged.select("span", "column_name", "value_count", "minimum", *quartiles, "maximum")


def calendar_spans() -> Column:
    """The day, the month and the whole history that an hour belongs to."""
    return F.array(F.concat_ws("-", "yyyy", "mm", "dd"), F.concat_ws("-", "yyyy", "mm"), F.lit("all"))
