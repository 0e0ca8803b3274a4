"""What the vendors delivered: each content once, clean lines apart from unusable ones, and a scorecard.

Vendors resend files under new names. Files of equal content (``etag``) are one
delivery, and the first to land stands for it. Landed rows are summed by file before
they meet the object listing, so the joins work on tables of file size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.hours import hour_start
from hourloom.functions.paths import DEFAULT_ROOT
from hourloom.functions.values import conversion_fails, is_missing, to_target
from hourloom.operators.landing import data_files
from hourloom.schema import ATTRIBUTES, ROW_NO, SOURCE_FILE, TARGET_TYPES


def resent_files(files: DataFrame) -> DataFrame:
    """``files`` with ``resent``: whether the same content landed earlier under another
    path (the smaller path counts as earlier on ties). Without an etag nothing is resent."""
    first = files.groupBy("etag").agg(F.min(F.struct(F.col("landed_at").isNull(), "landed_at", "path"))["path"].alias("_first"))
    return files.join(first, "etag", "left").withColumn("resent", F.coalesce(F.col("path") != F.col("_first"), F.lit(False))).drop("_first")


def delivered_lines(rows: DataFrame, listing: DataFrame, types: Mapping[str, T.DataType] = TARGET_TYPES) -> DataFrame:
    """Each landed line once, as text, with ``failing``: the columns whose value the
    target type cannot take.

    Rows of resent files are left out; files missing from ``listing`` are kept. In a
    file, rows equal in number and all attributes are one line, null matching null.
    """
    resent = resent_files(listing).where("resent").select(F.col("path").alias(SOURCE_FILE)).distinct()
    lines = rows.join(resent, SOURCE_FILE, "left_anti").select(SOURCE_FILE, ROW_NO, *types).distinct()
    failing = F.array(*[F.when(conversion_fails(c, t), F.lit(c)) for c, t in types.items()])
    # array_compact would do the same, but Spark does not compile what stands inside it.
    failing = F.array_except(failing, F.array(F.lit(None).cast("string")))
    return lines.withColumn("failing", failing)


def typed_lines(lines: DataFrame, types: Mapping[str, T.DataType] = TARGET_TYPES) -> DataFrame:
    """The lines without a failing column, in the target types."""
    return lines.where(F.size("failing") == 0).select(SOURCE_FILE, ROW_NO, *[to_target(c, t).alias(c) for c, t in types.items()])


def vendor_scorecard(listing: DataFrame, vendors: DataFrame, rows: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per vendor and day: files, late, resent and empty ones, rows, missing values and
    values that do not convert. Files of unknown vendors form a group of their own."""

    def each(test) -> Column:
        return sum((test(c).cast("int") for c in ATTRIBUTES[1:]), test(ATTRIBUTES[0]).cast("int"))

    content = rows.groupBy(F.col(SOURCE_FILE).alias("path")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(each(is_missing)).alias("_missing"),
        F.sum(each(lambda c: F.coalesce(conversion_fails(c, TARGET_TYPES[c]), F.lit(False)))).alias("_failures"),
    )
    senders = vendors.groupBy("path").agg(F.min("vendor").alias("vendor"))
    files = resent_files(data_files(listing, root)).join(senders, "path", "left").join(content, "path", "left")
    key = F.col("hour_key")
    day = F.make_date(*[F.substring(key, at, n).cast("int") for at, n in ((1, 4), (5, 2), (7, 2))])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return files.groupBy("vendor", day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("landed_at") >= hour_start(key) + F.expr("INTERVAL 1 HOUR")).alias("late_files"),
        F.count_if("resent").alias("resent_files"),
        F.count_if(F.col("_rows").isNull()).alias("empty_files"),
        total("_rows").alias("rows"),
        total("_missing").alias("missing"),
        total("_failures").alias("failures"),
    )
