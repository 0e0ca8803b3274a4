"""Quality checks on the typed table: implausible values, outliers, repeats.

The analysis found ages of 0, late-payment counts of 98 that cannot fit in
two years, extreme utilization ratios and rows loaded twice. These operators
count or separate such rows; they never change a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.profile import _with_fences, box_fences
from hourloom.schema import (
    LATE_PAYMENT_DAYS,
    LATE_PAYMENT_HORIZON_DAYS,
    RANGE_BOUNDS,
    quote,
)


def _bounds_fail(col: str, lower: float | None, upper: float | None):
    c = F.col(col)
    cond = F.lit(False)
    if lower is not None:
        cond = cond | (c < F.lit(lower))
    if upper is not None:
        cond = cond | (c > F.lit(upper))
    return c.isNotNull() & cond


def range_check(
    df: DataFrame,
    bounds: Mapping[str, tuple[float | None, float | None]] = RANGE_BOUNDS,
) -> DataFrame:
    """Per bounded column: the bounds, non-null values checked and failures.

    Nulls are never failures; an unbounded side is null.
    """
    cols = list(bounds)
    agg = df.agg(
        *[F.count(F.col(c)).alias(f"c_{i}") for i, c in enumerate(cols)],
        *[
            F.count_if(_bounds_fail(c, *bounds[c])).alias(f"f_{i}")
            for i, c in enumerate(cols)
        ],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(bounds[c][0]).cast("double").alias("lower"),
                    F.lit(bounds[c][1]).cast("double").alias("upper"),
                    F.col(f"c_{i}").cast("long").alias("checked"),
                    F.col(f"f_{i}").cast("long").alias("failures"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*")


def late_payment_check(
    df: DataFrame,
    days_by_col: Mapping[str, int] = LATE_PAYMENT_DAYS,
    horizon: int = LATE_PAYMENT_HORIZON_DAYS,
) -> DataFrame:
    """Flag late counts that cannot fit in the horizon: count * days > horizon.

    With a two-year horizon the largest plausible counts are 24, 12 and 8.
    """
    cols = list(days_by_col)
    limits = {c: horizon // days_by_col[c] for c in cols}
    agg = df.agg(
        *[
            F.count_if(F.col(c) > F.lit(limits[c])).alias(f"f_{i}")
            for i, c in enumerate(cols)
        ],
        *[F.max(F.col(c)).alias(f"x_{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(days_by_col[c]).cast("int").alias("days"),
                    F.lit(limits[c]).cast("int").alias("max_plausible"),
                    F.col(f"f_{i}").cast("long").alias("failures"),
                    F.col(f"x_{i}").cast("int").alias("max_value"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*")


def remove_outliers(
    df: DataFrame, col: str, whis: float = 1.5, exact: bool = True
) -> DataFrame:
    """Drop the rows a box plot shows as outliers; keep rows whose value is null.

    Together with ``box_outliers`` it splits the input exactly.
    """
    v = F.col(col).cast("double")
    kept = _with_fences(df, col, whis, exact).where(
        v.isNull() | ((v >= F.col("lower_fence")) & (v <= F.col("upper_fence")))
    )
    return kept.select(*[quote(c) for c in df.columns])


def rate_by_band(df: DataFrame, col: str, label: str, width: int = 10) -> DataFrame:
    """Rate of the label per band ``floor(col / width) * width``.

    Rows with a null value are left out; rows with a null label count in
    ``rows`` but not in ``positives``.
    """
    band = (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("int")
    agg = (
        df.where(F.col(col).isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("long").alias("positives"),
        )
    )
    return agg.select(
        "band_start",
        "rows",
        "positives",
        F.try_divide(F.col("positives"), F.col("rows")).cast("double").alias(
            "default_rate"
        ),
    ).orderBy("band_start")


def repeated_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    cols = list(cols) if cols is not None else df.columns
    return (
        df.groupBy(*[quote(c) for c in cols])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def quality_report(
    df: DataFrame,
    outlier_col: str,
    bounds: Mapping[str, tuple[float | None, float | None]] = RANGE_BOUNDS,
    days_by_col: Mapping[str, int] = LATE_PAYMENT_DAYS,
    horizon: int = LATE_PAYMENT_HORIZON_DAYS,
    whis: float = 1.5,
    exact: bool = True,
) -> DataFrame:
    """All quality findings in one table of rule, column, checked and failures.

    Rules: ``missing`` per column over all rows; ``range`` and ``late_payment``
    over non-null values; ``outlier`` for values strictly outside the box-plot
    fences of ``outlier_col``. One pass computes every count except the
    outliers, which need the fences first.
    """
    cols = df.columns
    limits = {c: horizon // days for c, days in days_by_col.items()}
    specs: list[tuple[str, str, object, object]] = []
    for c in cols:
        specs.append(("missing", c, F.count(F.lit(1)), F.count_if(F.col(quote(c)).isNull())))
    for c, (lo, hi) in bounds.items():
        specs.append(("range", c, F.count(F.col(c)), F.count_if(_bounds_fail(c, lo, hi))))
    for c, limit in limits.items():
        specs.append(
            ("late_payment", c, F.count(F.col(c)), F.count_if(F.col(c) > F.lit(limit)))
        )
    agg = df.agg(
        *[chk.alias(f"c_{i}") for i, (_, _, chk, _) in enumerate(specs)],
        *[bad.alias(f"f_{i}") for i, (_, _, _, bad) in enumerate(specs)],
    )
    simple = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(c).alias("column_name"),
                        F.col(f"c_{i}").cast("long").alias("checked"),
                        F.col(f"f_{i}").cast("long").alias("failures"),
                    )
                    for i, (rule, c, _, _) in enumerate(specs)
                ]
            )
        ).alias("r")
    ).select("r.*")

    fences = box_fences(df, outlier_col, whis, exact).select("lower_fence", "upper_fence")
    v = F.col(outlier_col).cast("double")
    outliers = (
        df.select(v.alias("_v"))
        .crossJoin(F.broadcast(fences))
        .agg(
            F.count(F.col("_v")).alias("checked"),
            F.count_if(
                (F.col("_v") < F.col("lower_fence")) | (F.col("_v") > F.col("upper_fence"))
            ).alias("failures"),
        )
        .select(
            F.lit("outlier").alias("rule"),
            F.lit(outlier_col).alias("column_name"),
            F.col("checked").cast("long").alias("checked"),
            F.col("failures").cast("long").alias("failures"),
        )
    )
    return simple.unionByName(outliers).withColumn(
        "failure_rate",
        F.try_divide(F.col("failures"), F.col("checked")).cast("double"),
    )


def repeated_lines(rows: DataFrame, file_col: str, line_cols: Sequence[str], vendors: DataFrame) -> DataFrame:
    """Per file: its vendor, rows, lines that occur more than once and the surplus rows.

    Two rows are the same line when all ``line_cols`` are equal, null matching null.
    ``vendors`` names the vendor of each ``path``; unknown ones stay null.
    """
    lines = rows.groupBy(file_col, *line_cols).agg(F.count(F.lit(1)).alias("_n"))
    files = lines.groupBy(file_col).agg(
        F.sum("_n").alias("rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_lines"),
        F.sum(F.col("_n") - 1).alias("extra_rows"),
    )
    named = vendors.select(F.col("path").alias(file_col), "vendor")
    return files.join(named, file_col, "left").select(
        file_col, "vendor", "rows", "repeated_lines", "extra_rows"
    )


def outliers_by_group(df: DataFrame, col: str, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Per group: rows, rows with a value, and values beyond the whole table's box-plot fences."""
    fences = box_fences(df, col, whis).select("lower_fence", "upper_fence")
    v = F.col(col).cast("double")
    beyond = (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    counts = df.crossJoin(F.broadcast(fences)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("checked"),
        F.count_if(beyond).alias("outliers"),
    )
    return counts.withColumn("outlier_rate", F.try_divide("outliers", "checked"))
