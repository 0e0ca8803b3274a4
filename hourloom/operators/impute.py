"""Imputation: the analysis's advice for missing and impossible values.

Statistics (median, mode, mean and deviation) are computed once as a one-row
frame and broadcast, so the table is rewritten in a single streaming pass and
every row sees the same statistic. Results that can end in ``.5`` are double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.operators.stats import mode_value, quantiles, unpivot_values
from hourloom.schema import quote


def _median_row(df: DataFrame, col: str, where: Column | None, exact: bool) -> DataFrame:
    values = df.select(F.col(col).cast("double").alias("value"))
    if where is not None:
        values = df.where(where).select(F.col(col).cast("double").alias("value"))
    q = quantiles(values.where(F.col("value").isNotNull()), "value", [0.5], exact=exact)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(q.withColumn("_one", F.lit(1)), "_one", "left").select(
        F.col("q0").alias("_median")
    )


def _replace(joined: DataFrame, columns: Sequence[str], col: str, value: Column) -> DataFrame:
    return joined.select(
        *[value.alias(c) if c == col else F.col(quote(c)) for c in columns]
    )


def impute_median(df: DataFrame, col: str, exact: bool = True) -> DataFrame:
    """Fill nulls of ``col`` with its median; the column becomes double.

    With ``exact=False`` the median is an actual value within a small rank
    error, for columns too large for an exact one. An all-null column stays
    null.
    """
    stats = _median_row(df, col, None, exact)
    joined = df.crossJoin(F.broadcast(stats))
    return _replace(joined, df.columns, col, F.coalesce(F.col(col).cast("double"), F.col("_median")))


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls of ``col`` with its most frequent value, the smallest on ties."""
    m = mode_value(df.select(col), col)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    stats = one.join(m.withColumn("_one", F.lit(1)), "_one", "left").select(
        F.col("mode").alias("_mode")
    )
    joined = df.crossJoin(F.broadcast(stats))
    return _replace(joined, df.columns, col, F.coalesce(F.col(col), F.col("_mode")))


def replace_with_median(
    df: DataFrame, col: str, sentinel: float = 0, exclude_sentinel: bool = False
) -> DataFrame:
    """Replace a sentinel value with the column median; the column becomes double.

    The median is taken over all non-null values, sentinels included, unless
    ``exclude_sentinel`` is set. Nulls stay null.
    """
    where = F.col(col) != F.lit(sentinel) if exclude_sentinel else None
    stats = _median_row(df, col, where, True)
    joined = df.crossJoin(F.broadcast(stats))
    c = F.col(col).cast("double")
    return _replace(
        joined, df.columns, col, F.when(F.col(col) == F.lit(sentinel), F.col("_median")).otherwise(c)
    )


def uniform_hash(seed: int, tag: str, key: Column) -> Column:
    """A repeatable uniform draw in (0, 1) from the md5 of ``seed:tag:key``.

    The first eight hex digits give an integer below 2**32; adding one half
    keeps the draw away from 0 and 1. The same key always gives the same draw,
    whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key))
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(float(2**32))


def normal_draw(seed: int, key: Column, mean: Column, stddev: Column) -> Column:
    """Box-Muller draw ``mean + stddev * sqrt(-2 ln u1) * cos(2 pi u2)``."""
    u1 = uniform_hash(seed, "u1", key)
    u2 = uniform_hash(seed, "u2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return mean + stddev * z


def _mean_and_stddev(df: DataFrame, col: str) -> DataFrame:
    """One row: mean and sample standard deviation of a column.

    For integral columns the sums are exact decimals, so the statistics (and
    every draw built on them) do not depend on how rows are partitioned;
    floating columns use Spark's streaming moments.
    """
    dtype = df.schema[col].dataType
    if not isinstance(dtype, T.IntegralType):
        return df.agg(
            F.avg(F.col(col).cast("double")).alias("_mean"),
            F.stddev_samp(F.col(col).cast("double")).alias("_sd"),
        )
    d = F.col(col).cast(T.DecimalType(38, 0))
    sums = df.agg(
        F.count(F.col(col)).alias("_n"),
        F.sum(d).alias("_s"),
        F.sum(d * d).alias("_ss"),
    )
    # With s = q * n + r, the squared deviations add up to ss - q * (s + r) - r * r / n.
    # All but the last, small term is whole, so large values lose no digits.
    n = F.col("_n").cast("double")
    whole = sums.where("_n > 0").withColumn("_q", F.expr("_s div _n").cast("decimal(19,0)"))
    whole = whole.withColumn("_r", F.expr("cast(_s - _q * _n AS decimal(19,0))"))
    rest = F.col("_r").cast("double")
    squares = F.expr("cast(_ss - _q * (_s + _r) AS double)") - rest * rest / n
    var = F.when(F.col("_n") > 1, squares / (n - F.lit(1.0)))
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(whole.withColumn("_one", F.lit(1)), "_one", "left").select(
        (F.col("_s").cast("double") / n).alias("_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("_sd"),
    )


def impute_normal(
    df: DataFrame,
    col: str,
    key: Column,
    seed: int = 42,
    lower: float | None = None,
) -> DataFrame:
    """Fill nulls of ``col`` with repeatable normal draws; the column becomes double.

    The draws use the mean and sample standard deviation of the present
    values. ``key`` must identify a row; equal keys get equal draws. Draws may
    be negative unless ``lower`` clips them.
    """
    stats = _mean_and_stddev(df, col)
    joined = df.crossJoin(F.broadcast(stats))
    draw = normal_draw(seed, key, F.col("_mean"), F.col("_sd"))
    if lower is not None:
        draw = F.greatest(draw, F.lit(float(lower)))
    return _replace(joined, df.columns, col, F.coalesce(F.col(col).cast("double"), draw))


def prepare_dataset(
    df: DataFrame,
    income: str = "monthly_income",
    dependents: str = "number_of_dependents",
    age: str = "age",
    age_sentinel: float = 0,
) -> DataFrame:
    """Apply the closing advice in one pass over the table.

    Missing income becomes the median income, missing dependents the most
    frequent value, and the impossible age 0 the median age (zeros included).
    Every statistic comes from the input before any replacement; the two
    medians share one quantile computation and all statistics sit in one
    broadcast row.
    """
    long = unpivot_values(df, [income, age])
    med = quantiles(long, "value", [0.5], ["column_name"])
    stats_med = med.agg(
        F.max(F.when(F.col("column_name") == income, F.col("q0"))).alias("_inc"),
        F.max(F.when(F.col("column_name") == age, F.col("q0"))).alias("_age"),
    )
    m = mode_value(df.select(dependents), dependents)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    stats = (
        one.crossJoin(stats_med)
        .join(m.withColumn("_one", F.lit(1)), "_one", "left")
        .select("_inc", "_age", F.col("mode").alias("_dep"))
    )
    joined = df.crossJoin(F.broadcast(stats))
    replaced = {
        income: F.coalesce(F.col(income).cast("double"), F.col("_inc")),
        dependents: F.coalesce(F.col(dependents), F.col("_dep")),
        age: F.when(F.col(age) == F.lit(age_sentinel), F.col("_age")).otherwise(
            F.col(age).cast("double")
        ),
    }
    return joined.select(
        *[replaced[c].alias(c) if c in replaced else F.col(quote(c)) for c in df.columns]
    )


__all__: Sequence[str] = (
    "impute_median",
    "impute_mode",
    "impute_normal",
    "normal_draw",
    "prepare_dataset",
    "replace_with_median",
    "uniform_hash",
)
