"""Jobs over the typed loan table: the exploratory analysis and its advice.

Each job reads ``loan_applicants`` from a data folder and applies one
operator. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views.
"""

from __future__ import annotations

import logging
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import bands, clean, correlation, identifiers, impute, profile, quality, risk
from hourloom.plans.sql_text import q
from hourloom.schema import (
    AGE,
    ATTRIBUTES,
    COUNT_COLUMNS,
    DEPENDENTS,
    INCOME,
    LABEL,
    OPEN_LINES,
    PROPERTY_LOANS,
    UTILIZATION,
)
from hourloom.sources.tables import LOAN_APPLICANTS, read_table


def _loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAN_APPLICANTS)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the typed table, rows with nulls included."""
    return profile.row_count(_loans(spark, folder))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM loan_applicants"


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every column, with exact interpolated quartiles."""
    return profile.describe(_loans(spark, folder), list(ATTRIBUTES))


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with approximate quartiles, for very large tables."""
    return profile.describe(_loans(spark, folder), list(ATTRIBUTES), exact=False)


DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({q(c)})::BIGINT AS count, "
    f"avg({q(c)}::DOUBLE) AS mean, stddev_samp({q(c)}::DOUBLE) AS stddev, "
    f"min({q(c)})::DOUBLE AS min, quantile_cont({q(c)}::DOUBLE, 0.25) AS p25, "
    f"quantile_cont({q(c)}::DOUBLE, 0.5) AS p50, quantile_cont({q(c)}::DOUBLE, 0.75) AS p75, "
    f"max({q(c)})::DOUBLE AS max FROM loan_applicants"
    for c in ATTRIBUTES
)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column and their share of all rows."""
    return profile.null_profile(_loans(spark, folder))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count_if({q(c)} IS NULL{' OR isnan(' + q(c) + ')' if c in ('revolving_utilization_of_unsecured_lines', 'debt_ratio') else ''})::BIGINT AS null_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE count_if({q(c)} IS NULL{' OR isnan(' + q(c) + ')' if c in ('revolving_utilization_of_unsecured_lines', 'debt_ratio') else ''}) / count(*) END::DOUBLE AS null_rate "
    f"FROM loan_applicants"
    for c in ATTRIBUTES
)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of the delinquency label."""
    return profile.class_balance(_loans(spark, folder), LABEL)


CLASS_BALANCE_SQL = (
    f"SELECT {LABEL} AS label, count(*)::BIGINT AS rows FROM loan_applicants "
    f"WHERE {LABEL} IS NOT NULL GROUP BY 1 ORDER BY 1"
)


def positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delinquent applicants over all rows."""
    return profile.positive_rate(_loans(spark, folder), LABEL)


POSITIVE_RATE_SQL = (
    f"SELECT count(*)::BIGINT AS rows, coalesce(sum({LABEL}), 0)::BIGINT AS positives, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum({LABEL}), 0) / count(*) END::DOUBLE "
    f"AS positive_rate FROM loan_applicants"
)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Value frequencies of open lines, property loans and dependents."""
    return profile.value_counts(_loans(spark, folder), list(COUNT_COLUMNS))


VALUE_COUNTS_SQL = (
    "SELECT column_name, value, count, row_number() OVER (PARTITION BY column_name "
    "ORDER BY count DESC, value)::INTEGER AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::INTEGER AS value, count(*)::BIGINT AS count "
        f"FROM loan_applicants WHERE {c} IS NOT NULL GROUP BY 2"
        for c in COUNT_COLUMNS
    )
    + ")"
)


def capped_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies up to 10 of property loans and dependents, in value order."""
    return profile.capped_counts(_loans(spark, folder), [PROPERTY_LOANS, DEPENDENTS], 10)


CAPPED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::INTEGER AS value, count(*)::BIGINT AS count "
    f"FROM loan_applicants WHERE {c} <= 10 GROUP BY 2"
    for c in (PROPERTY_LOANS, DEPENDENTS)
)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic-width histograms of age and open credit lines."""
    return profile.histogram(_loans(spark, folder), [AGE, OPEN_LINES])


def _histogram_sql(source: str, keys: str) -> str:
    return f"""
WITH v AS ({source}),
s AS (
  SELECT {keys}, count(*) AS n, min(value) AS lo, max(value) - min(value) AS r,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM v GROUP BY {keys}),
k AS (
  SELECT *, CASE WHEN r = 0 THEN 1 ELSE least(1000, ceil(r / CASE WHEN iqr > 0
      THEN least(r / (log2(n) + 1), 2 * iqr / cbrt(n)) ELSE r / (log2(n) + 1) END))::INTEGER END AS k
  FROM s),
b AS (SELECT {keys}, lo, r, k, unnest(range(0, k)) AS bin FROM k),
c AS (
  SELECT {', '.join('v.' + x.strip() for x in keys.split(','))},
         CASE WHEN k.r = 0 THEN 0 ELSE least(floor((v.value - k.lo) * k.k / k.r), k.k - 1)::INTEGER END AS bin,
         count(*) AS cnt
  FROM v JOIN k USING ({keys}) GROUP BY ALL)
SELECT {', '.join('b.' + x.strip() for x in keys.split(','))}, b.bin::INTEGER AS bin,
  (CASE WHEN b.r = 0 THEN b.lo - 0.5 ELSE b.lo + b.bin * b.r / b.k END)::DOUBLE AS lower,
  (CASE WHEN b.r = 0 THEN b.lo + 0.5 ELSE b.lo + (b.bin + 1) * b.r / b.k END)::DOUBLE AS upper,
  coalesce(c.cnt, 0)::BIGINT AS count
FROM b LEFT JOIN c USING ({keys}, bin)
"""


HISTOGRAM_SQL = _histogram_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM loan_applicants "
        f"WHERE {c} IS NOT NULL"
        for c in (AGE, OPEN_LINES)
    ),
    "column_name",
)


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """One age histogram per label class, each with its own edges."""
    return profile.histogram_by_class(_loans(spark, folder), AGE, LABEL)


HISTOGRAM_BY_CLASS_SQL = _histogram_sql(
    f"SELECT {LABEL} AS label, {AGE}::DOUBLE AS value FROM loan_applicants "
    f"WHERE {LABEL} IS NOT NULL AND {AGE} IS NOT NULL",
    "label",
)

_FENCES_SQL = f"""
SELECT count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3
FROM (SELECT {UTILIZATION}::DOUBLE AS v FROM loan_applicants WHERE {UTILIZATION} IS NOT NULL)
"""
_FENCED_SQL = (
    f"SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence "
    f"FROM ({_FENCES_SQL})"
)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of revolving utilization."""
    return profile.box_stats(_loans(spark, folder), UTILIZATION)


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of revolving utilization from approximate quartiles."""
    return profile.box_stats(_loans(spark, folder), UTILIZATION, exact=False)


BOX_STATS_SQL = f"""
WITH f AS ({_FENCED_SQL}),
v AS (SELECT {UTILIZATION}::DOUBLE AS v FROM loan_applicants WHERE {UTILIZATION} IS NOT NULL)
SELECT f.n::BIGINT AS n, f.q1, f.median, f.q3, f.q3 - f.q1 AS iqr, f.lower_fence, f.upper_fence,
  CASE WHEN f.n > 0 THEN coalesce(least((SELECT min(v) FROM v WHERE v >= f.lower_fence), f.q1), f.q1) END AS lower_whisker,
  CASE WHEN f.n > 0 THEN coalesce(greatest((SELECT max(v) FROM v WHERE v <= f.upper_fence), f.q3), f.q3) END AS upper_whisker,
  CASE WHEN f.n > 0 THEN (SELECT count(*) FROM v WHERE v < f.lower_fence OR v > f.upper_fence) END::BIGINT AS outliers
FROM f
"""


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose utilization lies beyond the box-plot fences."""
    return profile.box_outliers(_loans(spark, folder), UTILIZATION)


BOX_OUTLIERS_SQL = (
    f"SELECT l.* FROM loan_applicants l, ({_FENCED_SQL}) f "
    f"WHERE l.{UTILIZATION}::DOUBLE < f.lower_fence OR l.{UTILIZATION}::DOUBLE > f.upper_fence"
)


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows within the utilization fences, plus rows whose utilization is null."""
    return quality.remove_outliers(_loans(spark, folder), UTILIZATION)


REMOVE_OUTLIERS_SQL = (
    f"SELECT l.* FROM loan_applicants l, ({_FENCED_SQL}) f "
    f"WHERE l.{UTILIZATION} IS NULL OR l.{UTILIZATION}::DOUBLE BETWEEN f.lower_fence AND f.upper_fence"
)


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ages below 1 among the non-null ages."""
    return quality.range_check(_loans(spark, folder))


RANGE_CHECK_SQL = (
    f"SELECT 'age' AS column_name, 1.0::DOUBLE AS lower, NULL::DOUBLE AS upper, "
    f"count(age)::BIGINT AS checked, count_if(age < 1)::BIGINT AS failures FROM loan_applicants"
)


def late_payment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment counts that cannot fit in two years."""
    return quality.late_payment_check(_loans(spark, folder))


LATE_PAYMENT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {d}::INTEGER AS days, {730 // d}::INTEGER AS max_plausible, "
    f"count_if({c} > {730 // d})::BIGINT AS failures, max({c})::INTEGER AS max_value FROM loan_applicants"
    for c, d in (
        ("number_of_time30_59_days_past_due_not_worse", 30),
        ("number_of_time60_89_days_past_due_not_worse", 60),
        ("number_of_times90_days_late", 90),
    )
)


def rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per ten-year age band."""
    return quality.rate_by_band(_loans(spark, folder), AGE, LABEL, 10)


RATE_BY_BAND_SQL = (
    f"SELECT (floor(age / 10) * 10)::INTEGER AS band_start, count(*)::BIGINT AS rows, "
    f"coalesce(sum({LABEL}), 0)::BIGINT AS positives, "
    f"(coalesce(sum({LABEL}), 0) / count(*))::DOUBLE AS default_rate "
    f"FROM loan_applicants WHERE age IS NOT NULL GROUP BY 1"
)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, impossible ages and late counts, utilization outliers."""
    return quality.quality_report(_loans(spark, folder), UTILIZATION)


QUALITY_REPORT_SQL = (
    "SELECT rule, column_name, checked::BIGINT AS checked, failures::BIGINT AS failures, "
    "CASE WHEN checked = 0 THEN NULL ELSE failures / checked END::DOUBLE AS failure_rate FROM ("
    + " UNION ALL ".join(
        f"SELECT 'missing' AS rule, '{c}' AS column_name, count(*) AS checked, "
        f"count_if({c} IS NULL) AS failures FROM loan_applicants"
        for c in ATTRIBUTES
    )
    + " UNION ALL SELECT 'range', 'age', count(age), count_if(age < 1) FROM loan_applicants"
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'late_payment', '{c}', count({c}), count_if({c} > {lim}) FROM loan_applicants"
        for c, lim in (
            ("number_of_time30_59_days_past_due_not_worse", 24),
            ("number_of_time60_89_days_past_due_not_worse", 12),
            ("number_of_times90_days_late", 8),
        )
    )
    + f" UNION ALL SELECT 'outlier', '{UTILIZATION}', count(l.{UTILIZATION}), "
    f"count_if(l.{UTILIZATION}::DOUBLE < f.lower_fence OR l.{UTILIZATION}::DOUBLE > f.upper_fence) "
    f"FROM loan_applicants l, ({_FENCED_SQL}) f"
    + ")"
)


def repeated_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyless target that occur more than once."""
    return quality.repeated_rows(_loans(spark, folder), list(ATTRIBUTES))


REPEATED_TARGET_ROWS_SQL = (
    f"SELECT {', '.join(ATTRIBUTES)}, count(*)::BIGINT AS copies FROM loan_applicants "
    f"GROUP BY ALL HAVING count(*) >= 2"
)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the delinquent class (label 1)."""
    return clean.filter_equals(_loans(spark, folder), LABEL, 1)


FILTER_EQUALS_SQL = f"SELECT * FROM loan_applicants WHERE {LABEL} = 1"


def filter_at_most(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with at most 10 property loans."""
    return clean.filter_at_most(_loans(spark, folder), PROPERTY_LOANS, 10)


FILTER_AT_MOST_SQL = f"SELECT * FROM loan_applicants WHERE {PROPERTY_LOANS} <= 10"

_MEDIAN_INCOME = (
    f"(SELECT quantile_cont({INCOME}::DOUBLE, 0.5) FROM loan_applicants WHERE {INCOME} IS NOT NULL)"
)
_MEDIAN_AGE = f"(SELECT quantile_cont({AGE}::DOUBLE, 0.5) FROM loan_applicants WHERE {AGE} IS NOT NULL)"
_MODE_DEPENDENTS = (
    f"(SELECT {DEPENDENTS} FROM loan_applicants WHERE {DEPENDENTS} IS NOT NULL "
    f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)


def _replace_sql(fills: dict[str, str]) -> str:
    cols = ", ".join(f"{fills[c]} AS {c}" if c in fills else c for c in ATTRIBUTES)
    return f"SELECT {cols} FROM loan_applicants"


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing monthly income filled with the median income."""
    return impute.impute_median(_loans(spark, folder), INCOME)


def approx_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing monthly income filled with an approximate median."""
    return impute.impute_median(_loans(spark, folder), INCOME, exact=False)


IMPUTE_MEDIAN_SQL = _replace_sql({INCOME: f"coalesce({INCOME}::DOUBLE, {_MEDIAN_INCOME})"})


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing dependents filled with the most frequent value."""
    return impute.impute_mode(_loans(spark, folder), DEPENDENTS)


IMPUTE_MODE_SQL = _replace_sql({DEPENDENTS: f"coalesce({DEPENDENTS}, {_MODE_DEPENDENTS})"})


def replace_with_median(spark: SparkSession, folder: str) -> DataFrame:
    """Age 0 replaced with the median age, zeros included in the median."""
    return impute.replace_with_median(_loans(spark, folder), AGE, 0)


REPLACE_WITH_MEDIAN_SQL = _replace_sql(
    {AGE: f"CASE WHEN {AGE} = 0 THEN {_MEDIAN_AGE} ELSE {AGE}::DOUBLE END"}
)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis's closing advice applied: income, dependents and age fixed."""
    return impute.prepare_dataset(_loans(spark, folder))


PREPARE_DATASET_SQL = _replace_sql(
    {
        INCOME: f"coalesce({INCOME}::DOUBLE, {_MEDIAN_INCOME})",
        DEPENDENTS: f"coalesce({DEPENDENTS}, {_MODE_DEPENDENTS})",
        AGE: f"CASE WHEN {AGE} = 0 THEN {_MEDIAN_AGE} ELSE {AGE}::DOUBLE END",
    }
)


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory analysis of the typed table as one long table."""
    return profile.profile_report(
        _loans(spark, folder), LABEL, UTILIZATION, [AGE, OPEN_LINES], list(COUNT_COLUMNS)
    )


def describe_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every other column within each class of the label."""
    return profile.describe_by_class(_loans(spark, folder), LABEL, [c for c in ATTRIBUTES if c != LABEL])


DESCRIBE_BY_CLASS_SQL = " UNION ALL ".join(
    f"SELECT {LABEL} AS label, '{c}' AS column_name, count({q(c)})::BIGINT AS count, "
    f"avg({q(c)}::DOUBLE) AS mean, stddev_samp({q(c)}::DOUBLE) AS stddev, "
    f"min({q(c)})::DOUBLE AS min, quantile_cont({q(c)}::DOUBLE, 0.25) AS p25, "
    f"quantile_cont({q(c)}::DOUBLE, 0.5) AS p50, quantile_cont({q(c)}::DOUBLE, 0.75) AS p75, "
    f"max({q(c)})::DOUBLE AS max FROM loan_applicants WHERE {LABEL} IS NOT NULL GROUP BY 1"
    for c in ATTRIBUTES
    if c != LABEL
)


def attribute_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each pair of attributes moves together. Sentinels such as 98 and
    extreme values distort the correlation of values more than that of ranks."""
    return correlation.correlations(_loans(spark, folder), ATTRIBUTES)


_MEAN_RANK = "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2.0"
ATTRIBUTE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*)::BIGINT AS n, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman "
    f"FROM (SELECT x, y, {_MEAN_RANK.format('x')} AS rank_x, {_MEAN_RANK.format('y')} AS rank_y "
    f"FROM (SELECT {q(a)}::DOUBLE AS x, {q(b)}::DOUBLE AS y FROM loan_applicants) "
    "WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"
    for a, b in combinations(ATTRIBUTES, 2)
)


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bands of each attribute whose default rates steadily rise or fall."""
    return bands.risk_bands(read_table(spark, folder, LOAN_APPLICANTS), LABEL, [c for c in ATTRIBUTES if c != LABEL])


def row_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for a key of the keyless target table, which would make retried loads harmless."""
    return identifiers.row_identifiers(_loans(spark, folder), ATTRIBUTES)


def default_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant with a probability of serious delinquency. How well the model
    ranks the applicants held out goes to the log."""
    scored = risk.default_risk(_loans(spark, folder)).checkpoint()
    logging.getLogger(__name__).info("area under the ROC curve, held-out rows: %s", risk.area_under_roc(scored))
    return scored
