"""Distributed statistics shared by the profiling, quality and imputation code.

Exact quantiles. Spark's ``percentile`` keeps every distinct value of a group
in one aggregation buffer, which does not survive a high-cardinality column
(such as a utilization ratio) over billions of rows. Here a quantile is found
the way a distributed sort would find it, but touching only what is needed:

1. Repeats collapse: rows are counted per group and distinct value, however hot
   a value is.
2. Every distinct value gets a *monotone bucket*, its binary exponent and
   leading mantissa bits. Running sums over the buckets of a group (a table
   bounded by the number format, not by the data) give each bucket's first and
   last rank, and so the buckets that hold the wanted ranks.
3. Only the values of those buckets are sorted, each bucket in its own window
   partition, to read off the exact values.

One method serves every size, and everything is one lazy plan: the counts of
step 1 are shuffled once and used twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mantissa bits kept per bucket: 2**16 buckets per power of two.
BUCKET_BITS = 16
# Relative rank error of the approximate quantiles (1 / accuracy).
APPROX_ACCURACY = 10000


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
    dtype: T.DataType = T.DoubleType(),
) -> DataFrame:
    """Long form ``keys..., column_name, value`` of the non-null values.

    Values are cast to ``dtype`` (double by default, which widens floats).
    """
    long = df.select(
        *keys,
        *[F.col(c).cast(dtype).alias(c) for c in columns],
    ).unpivot(list(keys), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def monotone_bucket(v: Column | str, bits: int = BUCKET_BITS) -> Column:
    """A long that never decreases as the double ``v`` grows.

    Positive values map to ``(exponent + 1100) * 2**bits + leading mantissa
    bits``; negative values mirror that; zero maps to 0 and NaN (which Spark
    sorts above every number) to the largest bucket.
    """
    v = F.col(v) if isinstance(v, str) else v
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    m0 = a / F.pow(F.lit(2.0), e0)
    # log2 may be off by one ulp next to a power of two; settle the exponent.
    e = F.when(m0 >= 2.0, e0 + 1).when(m0 < 1.0, e0 - 1).otherwise(e0)
    m = a / F.pow(F.lit(2.0), e)
    scale = 1 << bits
    mag = (e + 1100) * scale + F.floor((m - 1.0) * scale)
    top = F.lit((4000 << bits)).cast("long")
    return (
        F.when(F.isnan(v), top)
        .when(F.isnull(v), F.lit(None).cast("long"))
        .when(a == F.lit(float("inf")), F.when(v > 0, top - 1).otherwise(-(top - 1)))
        .when(v > 0, mag.cast("long"))
        .when(v < 0, (-mag).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )


def _group_cols(keys: Sequence[str]) -> list[str]:
    return list(keys) if keys else ["_all"]


def exact_quantiles(
    values: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    prefix: str = "q",
) -> DataFrame:
    """Exact linearly interpolated quantiles per group, for any cardinality.

    For sorted values ``v[0..n-1]`` quantile ``p`` is
    ``v[i] + (h - i) * (v[i+1] - v[i])`` with ``h = p * (n - 1)``, ``i = floor(h)``
    (for 1, 2, 3, 10 the quartiles are 1.75, 2.5 and 4.75). Nulls are ignored
    and repeats count. Returns ``keys..., n, <prefix>0 .. <prefix>{k-1}``, one
    row per group that has values.
    """
    gk = _group_cols(keys)
    v = values.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    if not keys:
        v = v.withColumn("_all", F.lit(0))
    # The coalesce keeps the bucket from being null-checked before the shuffle,
    # so both uses of the counts share one exchange.
    counts = (
        v.groupBy(*gk, "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
        .withColumn("_b", F.coalesce(monotone_bucket("_v"), F.lit(0)))
    )
    running = Window.partitionBy(*gk).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = (
        counts.groupBy(*gk, "_b")
        .agg(F.sum("_w").alias("_bw"))
        .withColumn("_end", F.sum("_bw").over(running))
        .withColumn("_start", F.col("_end") - F.col("_bw"))
        .withColumn("n", F.sum("_bw").over(Window.partitionBy(*gk)))
    )
    # The ranks floor(h) and ceil(h) of each probability that lie in a bucket.
    last = F.col("n") - 1
    wanted_ranks = F.array_distinct(
        F.flatten(
            F.array(
                *[
                    F.array(F.floor(F.lit(float(p)) * last), F.ceil(F.lit(float(p)) * last))
                    for p in probs
                ]
            )
        )
    )
    wanted = buckets.select(
        *gk,
        "_b",
        "_start",
        "n",
        F.filter(wanted_ranks, lambda r: (r >= F.col("_start")) & (r < F.col("_end"))).alias("_ranks"),
    ).where(F.size("_ranks") > 0)
    in_bucket = Window.partitionBy(*gk, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = (
        counts.join(wanted, on=[*gk, "_b"])
        .withColumn("_to", F.col("_start") + F.sum("_w").over(in_bucket))
        .withColumn("_from", F.col("_to") - F.col("_w"))
        .withColumn("_ranks", F.filter("_ranks", lambda r: (r >= F.col("_from")) & (r < F.col("_to"))))
        .where(F.size("_ranks") > 0)
    )
    found = located.groupBy(*gk, "n").agg(
        F.map_from_entries(
            F.flatten(F.collect_list(F.transform("_ranks", lambda r: F.struct(r, F.col("_v")))))
        ).alias("_at")
    )

    def quantile(p: float) -> Column:
        h = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col("_at")[F.floor(h)], F.col("_at")[F.ceil(h)]
        return low + (h - F.floor(h)) * (high - low)

    out = found.select(*gk, "n", *[quantile(p).alias(f"{prefix}{i}") for i, p in enumerate(probs)])
    return out.drop("_all") if not keys else out


def approx_quantiles(
    values: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    prefix: str = "q",
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate quantiles that are actual values of the group.

    Each result's rank is within ``n / accuracy`` of the exact rank; the
    sketches merge in a bounded buffer whatever the data size.
    """
    gk = _group_cols(keys)
    v = values.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    if not keys:
        v = v.withColumn("_all", F.lit(0))
    pa = F.percentile_approx("_v", [float(p) for p in probs], accuracy)
    out = v.groupBy(*gk).agg(F.count(F.lit(1)).alias("n"), pa.alias("_qa")).select(
        *gk, "n", *[F.col("_qa")[i].alias(f"{prefix}{i}") for i in range(len(probs))]
    )
    return out.drop("_all") if not keys else out


def quantiles(
    values: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    prefix: str = "q",
    exact: bool = True,
) -> DataFrame:
    """Exact or approximate quantiles; see the two functions above."""
    if exact:
        return exact_quantiles(values, value, probs, keys, prefix)
    return approx_quantiles(values, value, probs, keys, prefix)


def moments(values: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per group."""
    v = F.col(value).cast("double")
    return values.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def column_names(spark, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """A small frame listing column names with their position."""
    return spark.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], f"_pos int, {name_col} string"
    )


def mode_value(values: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value per group, the smallest on ties."""
    counted = (
        values.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return counted.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct(-F.col("_c"), F.col(value))).alias("mode")
    )
