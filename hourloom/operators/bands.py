"""Bands of an attribute with steadily rising or falling default rates, cut where the data says."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.stats import monotone_bucket

_PARTS = "column_name string, rising boolean, lower double, upper double, rows long, positives long"
_BANDS = "column_name string, band int, lower double, upper double, rows long, positives long, default_rate double"


def pool(parts: Iterable[Sequence], rising: bool) -> list[list]:
    """Merge neighbours ``(lower, upper, rows, positives)`` until their rates strictly rise, or
    strictly fall. This is the least-squares fit among all such cuts. Rates are compared as
    whole numbers."""
    bands: list[list] = []
    for lower, upper, rows, positives in parts:
        band = [lower, upper, int(rows), int(positives)]
        while bands:
            before = bands[-1][3] * band[2] - band[3] * bands[-1][2]
            if before < 0 if rising else before > 0:
                break
            last = bands.pop()
            band = [last[0], band[1], last[2] + band[2], last[3] + band[3]]
        bands.append(band)
    return bands


def _pool_range(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("value")
    found = [
        (part["column_name"].iloc[0], rising, *band)
        for rising in (True, False)
        for band in pool(zip(part["value"], part["value"], part["rows"], part["positives"], strict=True), rising)
    ]
    return pd.DataFrame(found, columns=["column_name", "rising", "lower", "upper", "rows", "positives"])


def _choose(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("lower")
    cuts = [
        pool(parts.loc[parts["rising"] == rising, ["lower", "upper", "rows", "positives"]].itertuples(index=False), rising)
        for rising in (True, False)
    ]
    # All cuts have the same positives, so the smallest error has the largest of these sums.
    best = max(cuts, key=lambda bands: sum(Fraction(p * p, n) for _, _, n, p in bands))
    name = parts["column_name"].iloc[0]
    made = [(name, i + 1, *band, band[3] / band[2]) for i, band in enumerate(best)]
    return pd.DataFrame(made, columns=["column_name", "band", "lower", "upper", "rows", "positives", "default_rate"])


def risk_bands(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Per column, the bands whose default rates steadily rise or fall and fit the labels best.

    ``column_name, band`` (from 1, by value), ``lower`` and ``upper`` (the smallest and largest
    value in it), ``rows, positives, default_rate``. Rows count where label and value are known
    (not null, not NaN). Equal values are never split. Where rising and falling rates fit
    equally well, rising ones are taken. A column without known rows gives no bands.

    Rows are summed by value first. Neighbouring values are then merged range by range, in
    many tasks, and only what is left of each range meets in one task per column. Merging
    gives the same bands in whatever order it is done.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    known = df.where(F.col(label).isNotNull()).select(F.col(label).cast("long").alias("y"), F.explode(values).alias("x")).select("y", "x.*")
    known = known.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = known.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("positives"))
    ranges = counts.withColumn("range", monotone_bucket("value", 6)).groupBy("column_name", "range")
    parts = ranges.applyInPandas(_pool_range, _PARTS)
    return parts.groupBy("column_name").applyInPandas(_choose, _BANDS)
