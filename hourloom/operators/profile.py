"""Profiling operators: the exploratory analysis of a table as small DataFrames.

Each operator takes any DataFrame and returns a small result DataFrame;
nothing is collected while a plan is built. Statistics needed by a later step (quartiles, bin
edges, fences) stay in the plan as one-row-per-group frames that are
broadcast, so the large input is read in a streaming pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.values import conversion_fails, is_missing
from hourloom.operators.stats import (
    column_names,
    moments,
    quantiles,
    unpivot_values,
)
from hourloom.schema import TARGET_TYPES, quote, type_name

MAX_BINS = 1000


def _numeric_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
    ]


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows, overall or per group; rows full of nulls count too."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def _moments_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column, in one wide aggregate."""

    def of(c: str) -> Column:
        v = F.col(quote(c)).cast("double")
        stats = (F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v))
        names = ("count", "mean", "stddev", "min", "max")
        return F.struct(F.lit(c).alias("column_name"), *[s.alias(n) for s, n in zip(stats, names)])

    return df.agg(F.array(*[of(c) for c in cols]).alias("c")).select(F.inline("c"))


def describe(
    df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Per numeric column: count, mean, sample stddev, min, quartiles, max.

    Floats are widened to double. Quartiles interpolate linearly between
    order statistics (``exact=True``) or are actual values within a small
    rank error (``exact=False``). A column without values gives count 0 and
    nulls.
    """
    cols = _numeric_columns(df, cols)
    m = _moments_by_column(df, cols)
    q = quantiles(
        unpivot_values(df, cols), "value", [0.25, 0.5, 0.75], ["column_name"], prefix="p", exact=exact
    ).drop("n")
    names = column_names(df.sparkSession, cols)
    out = names.join(F.broadcast(m), "column_name", "left").join(
        F.broadcast(q), "column_name", "left"
    )
    return out.orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "stddev",
        "min",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        "max",
    )


def describe_by_class(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """``describe`` of each column within each non-null value of ``label``.

    NaN counts as missing. Every class present has a row for every column, with
    count 0 and nulls where the class has no values.
    """
    labelled = df.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), *cols)
    long = unpivot_values(labelled, cols, ["label"]).where(~F.isnan("value"))
    by = ["label", "column_name"]
    q = quantiles(long, "value", [0.25, 0.5, 0.75], by, prefix="p").drop("n")
    names = F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
    every = labelled.select("label").distinct().select("label", names)
    out = every.join(moments(long, "value", by), by, "left").join(q, by, "left")
    return out.select(
        *by,
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "stddev", "min",
        F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"),
        "max",
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: null count (NaN counts as null in float columns) and its share.

    The share is over all rows, so an empty table gives a null share.
    """
    cols = list(cols) if cols is not None else df.columns
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def nullish(c: str):
        col = F.col(quote(c))
        if isinstance(kinds[c], (T.FloatType, T.DoubleType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(nullish(c)).alias(c) for c in cols],
    )
    return (
        counts.unpivot(["_rows"], cols, "column_name", "null_count")
        .select(
            "column_name",
            F.col("null_count").cast("long").alias("null_count"),
            F.try_divide(F.col("null_count"), F.col("_rows")).cast("double").alias(
                "null_rate"
            ),
        )
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value, in label order."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("label")
    )


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """Sum of the label over all rows, null labels counted in the denominator."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("long").alias("positives"),
    )
    return agg.select(
        "rows",
        "positives",
        F.try_divide(F.col("positives"), F.col("rows")).cast("double").alias(
            "positive_rate"
        ),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, most frequent first.

    ``rank`` runs 1..k per column without gaps; ties go to the smaller value.
    """
    long = unpivot_values(df, cols, dtype=T.IntegerType())
    counted = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    order = Window.partitionBy("column_name").orderBy(
        F.col("count").desc(), F.col("value").asc()
    )
    return counted.withColumn("rank", F.row_number().over(order)).orderBy(
        "column_name", "rank"
    )


def capped_counts(df: DataFrame, cols: Sequence[str], limit: int = 10) -> DataFrame:
    """Frequencies of values up to an inclusive limit, in value order.

    Larger values and nulls are dropped, never clamped into the last value.
    """
    long = unpivot_values(df, cols, dtype=T.IntegerType())
    return (
        long.where(F.col("value") <= F.lit(limit))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("column_name", "value")
    )


def _bin_stats(values: DataFrame, keys: Sequence[str], max_bins: int) -> DataFrame:
    """Per group: n, min, range and the automatic bin count k.

    The width is the smaller of the Sturges width ``range / (log2 n + 1)`` and
    the Freedman-Diaconis width ``2 * IQR / cbrt(n)``, or Sturges when the
    IQR is 0; ``k = ceil(range / width)``, at most ``max_bins``.
    """
    base = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    q = quantiles(values, "value", [0.25, 0.75], keys, prefix="_q").drop("n")
    s = base.join(q, on=list(keys)) if keys else base.crossJoin(q)
    r = F.col("_max") - F.col("_min")
    sturges = r / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
    iqr = F.col("_q1") - F.col("_q0")
    fd = F.lit(2.0) * iqr / F.cbrt(F.col("n").cast("double"))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.least(F.ceil(r / width), F.lit(max_bins)).cast("int")
    return s.select(
        *keys,
        "n",
        "_min",
        r.alias("_range"),
        F.when(r > 0, k).otherwise(F.lit(1)).alias("_k"),
    )


def _histogram_long(
    values: DataFrame, keys: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Equal-width histograms of ``value`` per group, empty bins included."""
    keys = list(keys)
    stats = _bin_stats(values, keys, max_bins)
    # One row per group: broadcast so the values are binned in a single pass.
    joined = values.join(F.broadcast(stats), on=keys) if keys else values.crossJoin(
        F.broadcast(stats)
    )
    bin_of = F.when(
        F.col("_range") > 0,
        F.least(
            F.floor((F.col("value") - F.col("_min")) * F.col("_k") / F.col("_range")),
            F.col("_k") - 1,
        ),
    ).otherwise(F.lit(0))
    counts = joined.groupBy(*keys, bin_of.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    bins = stats.select(
        *keys,
        "_min",
        "_range",
        "_k",
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"),
    )
    edge = lambda i: F.col("_min") + i * F.col("_range") / F.col("_k")  # edge i of k
    lower = F.when(F.col("_range") > 0, edge(F.col("bin"))).otherwise(
        F.col("_min") - 0.5
    )
    upper = F.when(F.col("_range") > 0, edge(F.col("bin") + 1)).otherwise(
        F.col("_min") + 0.5
    )
    return bins.join(counts, on=[*keys, "bin"], how="left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def histogram(
    df: DataFrame, cols: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Equal-width histograms of each column with an automatic bin count.

    Edges are ``min + i * range / k``; a value falls in bin
    ``least(floor((x - min) * k / range), k - 1)``, so the maximum lands in the
    last bin. A constant column gets one bin ``[v - 0.5, v + 0.5]``; a column
    without values gives no rows.
    """
    long = unpivot_values(df, cols)
    return _histogram_long(long, ["column_name"], max_bins).orderBy(
        "column_name", "bin"
    )


def histogram_by_class(
    df: DataFrame, col: str, label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """One histogram of ``col`` per label class, each with its own edges."""
    values = df.where(F.col(label).isNotNull() & F.col(col).isNotNull()).select(
        F.col(label).alias("label"), F.col(col).cast("double").alias("value")
    )
    return _histogram_long(values, ["label"], max_bins).orderBy("label", "bin")


def box_fences(df: DataFrame, col: str, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """One row: n, q1, median, q3, iqr and the two fences of a box plot."""
    values = df.select(F.col(col).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )
    q = quantiles(values, "value", [0.25, 0.5, 0.75], exact=exact)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    q = one.join(q.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
    iqr = F.col("q2") - F.col("q0")
    return q.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - F.lit(whis) * iqr).alias("lower_fence"),
        (F.col("q2") + F.lit(whis) * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, col: str, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """Box-plot statistics: quartiles, fences, whiskers and the outlier count.

    Whiskers are the most extreme values within the fences and never fall
    inside the box. A value on a fence is not an outlier.
    """
    fences = box_fences(df, col, whis, exact)
    v = F.col(col).cast("double")
    flagged = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).crossJoin(
        F.broadcast(fences.select("lower_fence", "upper_fence"))
    )
    tails = flagged.agg(
        F.min(F.when(F.col("_v") >= F.col("lower_fence"), F.col("_v"))).alias("_lw"),
        F.max(F.when(F.col("_v") <= F.col("upper_fence"), F.col("_v"))).alias("_uw"),
        F.count_if(
            (F.col("_v") < F.col("lower_fence")) | (F.col("_v") > F.col("upper_fence"))
        ).alias("_out"),
    )
    return fences.crossJoin(tails).select(
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.when(F.col("n") > 0, F.coalesce(F.least("_lw", "q1"), F.col("q1"))).alias(
            "lower_whisker"
        ),
        F.when(F.col("n") > 0, F.coalesce(F.greatest("_uw", "q3"), F.col("q3"))).alias(
            "upper_whisker"
        ),
        F.when(F.col("n") > 0, F.col("_out")).cast("long").alias("outliers"),
    )


def _with_fences(df: DataFrame, col: str, whis: float, exact: bool) -> DataFrame:
    fences = box_fences(df, col, whis, exact).select("lower_fence", "upper_fence")
    return df.crossJoin(F.broadcast(fences))


def box_outliers(df: DataFrame, col: str, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """The rows a box plot draws beyond its whiskers; null values never are."""
    v = F.col(col).cast("double")
    out = _with_fences(df, col, whis, exact).where(
        (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    )
    return out.select(*[quote(c) for c in df.columns])


def type_profile(
    df: DataFrame, intended: Mapping[str, T.DataType] = TARGET_TYPES
) -> DataFrame:
    """Per column: actual and intended type, kind, missing and failing values.

    A value is missing when null, empty or containing ``NA``; it fails when
    present but not convertible to the intended type.
    """
    cols = [c for c in intended if c in df.columns]
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    agg = df.agg(
        *[F.count_if(is_missing(c)).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[
            F.count_if(conversion_fails(c, intended[c])).alias(f"f_{i}")
            for i, c in enumerate(cols)
        ],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("_pos"),
                    F.lit(c).alias("column_name"),
                    F.lit(actual[c]).alias("actual_type"),
                    F.lit(type_name(intended[c])).alias("intended_type"),
                    F.lit(
                        "numeric"
                        if isinstance(intended[c], T.NumericType)
                        else "categorical"
                    ).alias("kind"),
                    F.col(f"m_{i}").cast("long").alias("missing"),
                    F.col(f"f_{i}").cast("long").alias("failures"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*").orderBy("_pos").drop("_pos")


def conversion_failures(
    df: DataFrame, intended: Mapping[str, T.DataType] = TARGET_TYPES
) -> DataFrame:
    """Distinct raw values that are present but fail conversion, with counts.

    Values are reported exactly as they stand: case, spaces, Unicode and line
    breaks kept, long values whole.
    """
    cols = [c for c in intended if c in df.columns]
    failing = df.select(
        *[F.when(conversion_fails(c, intended[c]), F.col(c)).alias(c) for c in cols]
    )
    long = failing.unpivot([], cols, "column_name", "raw_value").where(
        F.col("raw_value").isNotNull()
    )
    return long.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


THOUSANDS_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
FULLWIDTH_PATTERN = "[\uff10-\uff19]"


def conversion_failures_by_group(
    df: DataFrame, types: Mapping[str, T.DataType], by: Sequence[str]
) -> DataFrame:
    """Per group and raw column: values checked, values that do not convert, and how
    many of those have thousands separators or full-width digits."""
    aggs = []
    for i, (c, kind) in enumerate(types.items()):
        present = ~is_missing(c)
        aggs += [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(present).alias("checked"),
                F.count_if(conversion_fails(c, kind)).alias("failures"),
                F.count_if(present & F.trim(c).rlike(THOUSANDS_PATTERN)).alias("thousands_separators"),
                F.count_if(present & F.col(c).rlike(FULLWIDTH_PATTERN)).alias("fullwidth_digits"),
            ).alias(f"c{i}")
        ]
    counts = df.groupBy(*by).agg(*aggs)
    each = counts.select(*by, F.explode(F.array(*[f"c{i}" for i in range(len(types))])).alias("c"))
    return each.select(
        *by,
        "c.column_name", "c.checked", "c.failures",
        F.try_divide("c.failures", "c.checked").alias("failure_rate"),
        "c.thousands_separators", "c.fullwidth_digits",
    )


def missing_by_group(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] | None = None
) -> DataFrame:
    """Per group and column: rows, missing values (null, empty, ``NA``) and rate.

    The counts are taken in one aggregate pass, then turned into long form,
    so the unpivot only touches one row per group.
    """
    by = list(by or [])
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(c)).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"m_{i}").cast("long").alias("missing"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(*by, "rows", rows.alias("r")).select(
        *by,
        "r.column_name",
        F.col("rows").cast("long").alias("rows"),
        "r.missing",
        F.try_divide(F.col("r.missing"), F.col("rows")).cast("double").alias(
            "missing_rate"
        ),
    )


def _long_rows(frame: DataFrame, section: str, name, metrics: dict) -> DataFrame:
    """One output row per metric of every row of ``frame``."""
    label = F.lit(name) if isinstance(name, str) else name
    return frame.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(section).alias("section"),
                        label.cast("string").alias("column_name"),
                        F.lit(metric).alias("metric"),
                        value.cast("double").alias("value"),
                    )
                    for metric, value in metrics.items()
                ]
            )
        ).alias("r")
    ).select("r.*")


def _keyed_rows(frame: DataFrame, section: str, name, metric, value) -> DataFrame:
    label = F.lit(name) if isinstance(name, str) else name
    return frame.select(
        F.lit(section).alias("section"),
        label.cast("string").alias("column_name"),
        metric.alias("metric"),
        value.cast("double").alias("value"),
    )


def profile_report(
    df: DataFrame,
    label: str,
    box_col: str,
    hist_cols: Sequence[str],
    count_cols: Sequence[str],
    cap: int = 10,
    class_hist_col: str = "age",
) -> DataFrame:
    """The whole exploratory analysis as one long table.

    Columns: ``section``, ``column_name``, ``metric``, ``value`` (double).
    Sections: shape, types (a metric per column names its data type), summary,
    missing, class_balance, positive_rate, box, frequency, capped_frequency,
    histogram and class_histogram. Each part is a small
    aggregate of the same input; persist the input first when it comes from
    a slow source.
    """
    cols = df.columns
    col = F.col
    summary = ("count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    box = ("n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
           "lower_whisker", "upper_whisker", "outliers")
    parts = [
        _long_rows(row_count(df), "shape", "*", {"rows": col("rows")}),
        _long_rows(row_count(df), "shape", "*", {"columns": F.lit(len(cols))}),
        df.sparkSession.createDataFrame(
            [("types", f.name, type_name(f.dataType), 1.0) for f in df.schema],
            "section string, column_name string, metric string, value double",
        ),
        _long_rows(describe(df, cols), "summary", col("column_name"),
                   {k: col(k) for k in summary}),
        _long_rows(null_profile(df), "missing", col("column_name"),
                   {"null_count": col("null_count"), "null_rate": col("null_rate")}),
        _keyed_rows(class_balance(df, label), "class_balance", label,
                    F.concat(F.lit("label="), col("label").cast("string")), col("rows")),
        _long_rows(positive_rate(df, label), "positive_rate", label,
                   {k: col(k) for k in ("rows", "positives", "positive_rate")}),
        _long_rows(box_stats(df, box_col), "box", box_col, {k: col(k) for k in box}),
        _keyed_rows(value_counts(df, count_cols), "frequency", col("column_name"),
                    F.concat(F.lit("value="), col("value").cast("string")), col("count")),
        _keyed_rows(capped_counts(df, count_cols, cap), "capped_frequency",
                    col("column_name"),
                    F.concat(F.lit("value="), col("value").cast("string")), col("count")),
        _keyed_rows(histogram(df, hist_cols), "histogram", col("column_name"),
                    F.format_string("bin=%d [%s, %s)", col("bin"), col("lower"), col("upper")),
                    col("count")),
        _keyed_rows(histogram_by_class(df, class_hist_col, label), "class_histogram", class_hist_col,
                    F.format_string("label=%s bin=%d [%s, %s)", col("label").cast("string"), col("bin"),
                                    col("lower"), col("upper")),
                    col("count")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
