"""Jobs over the landed rows: cleaning, typing and data-quality profiles.

Each job reads ``applicant_rows`` (one row per landed CSV line, all text)
from a data folder. The ``*_SQL`` constants state the same results in DuckDB
SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.hours import key_of_parts
from hourloom.functions.values import to_target
from hourloom.operators import clean, delivery, drift, impute, overlap, profile, quality
from hourloom.plans import sql_text as S
from hourloom.schema import (
    ATTRIBUTES,
    HOUR_PARTS,
    INCOME,
    ROW_NO,
    SOURCE_FILE,
    TARGET_TYPES,
    UTILIZATION,
)
from hourloom.session import fresh_dir
from hourloom.sources.tables import APPLICANT_ROWS, FILE_VENDORS, LANDING_FILES, read_table

RAW_COLUMNS = (ROW_NO, *ATTRIBUTES, *HOUR_PARTS, SOURCE_FILE)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICANT_ROWS)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows without the configured columns (the preset drops ``row_no``)."""
    return clean.drop_columns(_rows(spark, folder), [ROW_NO])


DROP_COLUMNS_SQL = f"SELECT {', '.join(c for c in RAW_COLUMNS if c != ROW_NO)} FROM applicant_rows"


def na_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes containing the marker ``NA`` set to null, as the ingest job does."""
    return clean.na_to_null(_rows(spark, folder), ATTRIBUTES)


NA_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN contains({c}, 'NA') THEN NULL ELSE {c} END AS {c}" if c in ATTRIBUTES else c
    for c in RAW_COLUMNS
) + " FROM applicant_rows"


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven attributes in target order, as text."""
    return clean.select_columns(_rows(spark, folder), ATTRIBUTES)


SELECT_COLUMNS_SQL = f"SELECT {', '.join(ATTRIBUTES)} FROM applicant_rows"


def cast_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """The attributes converted to the target types; failures become null."""
    return clean.cast_to_target(_rows(spark, folder), TARGET_TYPES, on_error="null")


CAST_TO_TARGET_SQL = f"SELECT {S.typed_select()} FROM applicant_rows"


def head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five landed rows by file, row number and then every column."""
    order = [SOURCE_FILE, ROW_NO, *[c for c in RAW_COLUMNS if c not in (SOURCE_FILE, ROW_NO)]]
    return clean.head(_rows(spark, folder), 5, order)


HEAD_SQL = (
    "SELECT position::INTEGER AS position, " + ", ".join(RAW_COLUMNS) + " FROM ("
    "SELECT *, row_number() OVER (ORDER BY "
    + ", ".join(
        f"{c} COLLATE \"C\" ASC NULLS LAST" if c != ROW_NO else f"{c} ASC NULLS LAST"
        for c in [SOURCE_FILE, ROW_NO, *[c for c in RAW_COLUMNS if c not in (SOURCE_FILE, ROW_NO)]]
    )
    + ") AS position FROM applicant_rows) WHERE position <= 5"
)


def type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: actual and intended type, missing and failing values."""
    return profile.type_profile(_rows(spark, folder), TARGET_TYPES)


TYPE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'string' AS actual_type, "
    f"'{TARGET_TYPES[c].simpleString()}' AS intended_type, 'numeric' AS kind, "
    f"count_if({S.missing(c)})::BIGINT AS missing, count_if({S.fails(c)})::BIGINT AS failures "
    f"FROM applicant_rows"
    for c in ATTRIBUTES
)


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values that fail conversion, per attribute, with counts."""
    return profile.conversion_failures(_rows(spark, folder), TARGET_TYPES)


CONVERSION_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*)::BIGINT AS occurrences "
    f"FROM applicant_rows WHERE {S.fails(c)} GROUP BY 2"
    for c in ATTRIBUTES
)


def null_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour and attribute, the share of missing values."""
    rows = _rows(spark, folder).withColumn("hour_key", key_of_parts())
    return profile.missing_by_group(rows, ATTRIBUTES, ["hour_key"])


NULL_RATE_BY_HOUR_SQL = " UNION ALL ".join(
    f"SELECT yyyy || mm || dd || hh AS hour_key, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count_if({S.missing(c)})::BIGINT AS missing, "
    f"(count_if({S.missing(c)}) / count(*))::DOUBLE AS missing_rate FROM applicant_rows GROUP BY 1"
    for c in ATTRIBUTES
)


def impute_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Missing incomes filled with repeatable normal draws keyed by file and line."""
    rows = _rows(spark, folder)
    typed = rows.select(
        SOURCE_FILE, ROW_NO, to_target(INCOME, TARGET_TYPES[INCOME]).alias(INCOME)
    )
    key = F.concat(
        F.coalesce(F.col(SOURCE_FILE), F.lit("")),
        F.lit(":"),
        F.coalesce(F.col(ROW_NO).cast("string"), F.lit("")),
    )
    return impute.impute_normal(typed, INCOME, key, seed=42)


def _u(tag: str) -> str:
    k = "coalesce(source_file, '') || ':' || coalesce(CAST(row_no AS VARCHAR), '')"
    return (
        f"((('0x' || substr(md5('42:{tag}:' || {k}), 1, 8))::UBIGINT::DOUBLE + 0.5) / 4294967296.0)"
    )


IMPUTE_NORMAL_SQL = f"""
WITH t AS (SELECT source_file, row_no, {S.to_target(INCOME)}::DOUBLE AS inc FROM applicant_rows),
s AS (SELECT avg(inc) AS m, stddev_samp(inc) AS sd FROM t)
SELECT source_file, row_no,
  coalesce(inc, s.m + s.sd * sqrt(-2 * ln({_u('u1')})) * cos(2 * pi() * {_u('u2')})) AS monthly_income
FROM t, s
"""


def conversion_failures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour and attribute, how many values fail conversion, and in which format."""
    rows = _rows(spark, folder).withColumn("hour_key", key_of_parts())
    return profile.conversion_failures_by_group(rows, TARGET_TYPES, ["hour_key"])


CONVERSION_FAILURES_BY_HOUR_SQL = " UNION ALL ".join(
    f"SELECT yyyy || mm || dd || hh AS hour_key, '{c}' AS column_name, "
    f"count_if(NOT {S.missing(c)})::BIGINT AS checked, count_if({S.fails(c)})::BIGINT AS failures, "
    f"(count_if({S.fails(c)}) / nullif(count_if(NOT {S.missing(c)}), 0))::DOUBLE AS failure_rate, "
    f"count_if(NOT {S.missing(c)} AND regexp_full_match(trim({c}, ' '), "
    f"'[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?'))::BIGINT AS thousands_separators, "
    f"count_if(NOT {S.missing(c)} AND regexp_matches({c}, '[０-９]'))::BIGINT AS fullwidth_digits "
    f"FROM applicant_rows GROUP BY 1"
    for c in ATTRIBUTES
)


def repeated_lines_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and its vendor, the lines that the file itself repeats."""
    vendors = read_table(spark, folder, FILE_VENDORS)
    return quality.repeated_lines(_rows(spark, folder), SOURCE_FILE, [ROW_NO, *ATTRIBUTES], vendors)


REPEATED_LINES_IN_FILES_SQL = f"""
SELECT source_file, any_value(vendor) AS vendor, sum(n)::BIGINT AS rows,
  count_if(n > 1)::BIGINT AS repeated_lines, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT source_file, count(*) AS n FROM applicant_rows GROUP BY source_file, row_no, {', '.join(ATTRIBUTES)})
LEFT JOIN file_vendors ON path = source_file GROUP BY source_file
"""


def outliers_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour, how many utilization values lie beyond the whole table's box-plot fences."""
    rows = _rows(spark, folder).select(
        key_of_parts().alias("hour_key"), to_target(UTILIZATION, TARGET_TYPES[UTILIZATION]).alias(UTILIZATION)
    )
    return quality.outliers_by_group(rows, UTILIZATION, ["hour_key"])


OUTLIERS_BY_HOUR_SQL = f"""
WITH t AS (SELECT yyyy || mm || dd || hh AS hour_key, {S.to_target(UTILIZATION)}::DOUBLE AS v FROM applicant_rows),
f AS (SELECT quantile_cont(v, 0.25) AS a, quantile_cont(v, 0.75) AS b FROM t)
SELECT hour_key, count(*)::BIGINT AS rows, count(v)::BIGINT AS checked,
  count_if(v < a - 1.5 * (b - a) OR v > b + 1.5 * (b - a))::BIGINT AS outliers,
  (count_if(v < a - 1.5 * (b - a) OR v > b + 1.5 * (b - a)) / nullif(count(v), 0))::DOUBLE AS outlier_rate
FROM t, f GROUP BY hour_key
"""


def clean_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line once, typed and ready for analysis.

    Two tables are written to a new folder under the shared one: ``clean`` with the
    typed rows, which is returned, and ``rejected`` with the lines that the target types
    cannot take, as they landed, and the names of their failing columns.
    """
    lines = delivery.delivered_lines(_rows(spark, folder), read_table(spark, folder, LANDING_FILES)).checkpoint()
    base = fresh_dir(spark, "applicants")
    lines.where(F.size("failing") > 0).write.parquet(f"{base}/rejected")
    typed = delivery.typed_lines(lines)
    typed.write.parquet(f"{base}/clean")
    return spark.read.schema(typed.schema).parquet(f"{base}/clean")


CLEAN_APPLICANTS_SQL = f"""
WITH f AS (SELECT path, first_value(path) OVER (PARTITION BY etag ORDER BY landed_at NULLS LAST, path) AS first_path
           FROM landing_files WHERE etag IS NOT NULL),
l AS (SELECT DISTINCT source_file, row_no, {', '.join(ATTRIBUTES)} FROM applicant_rows r
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.path = r.source_file AND f.path <> f.first_path))
SELECT source_file, row_no, {S.typed_select()} FROM l WHERE NOT ({' OR '.join(S.fails(c) for c in ATTRIBUTES)})
"""


def vendor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each vendor's values moved from the week before, by attribute."""
    return drift.vendor_drift(_rows(spark, folder), read_table(spark, folder, FILE_VENDORS))


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT source_file, yyyy||'-'||mm||'-'||dd AS day, '{c}' AS column_name, try_cast({S.numeric_text(c)} AS DOUBLE) AS v FROM applicant_rows"
    for c in ATTRIBUTES
)
VENDOR_DRIFT_SQL = f"""
WITH x AS (SELECT f.vendor, date_trunc('week', try_cast(day AS DATE))::DATE AS week, column_name, v
  FROM ({_VALUES_SQL}) a LEFT JOIN file_vendors f ON f.path = a.source_file WHERE isfinite(v) AND try_cast(day AS DATE) IS NOT NULL),
e AS (SELECT *, 1 AS now, 0 AS before FROM x UNION ALL SELECT vendor, week + 7, column_name, v, 0, 1 FROM x),
g AS (SELECT vendor, week, column_name, v, sum(now) AS now, sum(before) AS before FROM e GROUP BY ALL),
s AS (SELECT *, sum(now) OVER w AS n, sum(before) OVER w AS b, sum(now) OVER t AS nt, sum(before) OVER t AS bt FROM g
  WINDOW t AS (PARTITION BY vendor, week, column_name), w AS (PARTITION BY vendor, week, column_name ORDER BY v))
SELECT vendor, week, column_name, nt::BIGINT AS value_count, bt::BIGINT AS previous_count, max(abs(n / nt - b / bt)) AS distance
FROM s WHERE nt > 0 AND bt > 0 GROUP BY ALL
"""


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery volume and faults per vendor and day, to take up with the vendor."""
    listing, vendors = (read_table(spark, folder, t) for t in (LANDING_FILES, FILE_VENDORS))
    return delivery.vendor_scorecard(listing, vendors, _rows(spark, folder))


VENDOR_SCORECARD_SQL = f"""
WITH d AS ({S.data_files()}),
f AS (SELECT *, etag IS NOT NULL AND path <> first_value(path) OVER (PARTITION BY etag ORDER BY landed_at NULLS LAST, path) AS resent FROM d),
v AS (SELECT path, min(vendor) AS vendor FROM file_vendors GROUP BY 1),
r AS (SELECT source_file, count(*) AS n, sum({' + '.join(S.missing(c) + '::INT' for c in ATTRIBUTES)}) AS missing,
        sum({' + '.join(f'coalesce({S.fails(c)}, false)::INT' for c in ATTRIBUTES)}) AS failures
      FROM applicant_rows GROUP BY 1)
SELECT v.vendor, strptime(left(f.hour_key, 8), '%Y%m%d')::DATE AS day, count(*) AS files,
  count_if(f.landed_at >= strptime(f.hour_key || '00+00', '%Y%m%d%H%M%z') + INTERVAL 1 HOUR)::BIGINT AS late_files,
  count_if(f.resent)::BIGINT AS resent_files, count_if(r.n IS NULL)::BIGINT AS empty_files,
  coalesce(sum(r.n), 0)::BIGINT AS rows, coalesce(sum(r.missing), 0)::BIGINT AS missing, coalesce(sum(r.failures), 0)::BIGINT AS failures
FROM f LEFT JOIN v USING (path) LEFT JOIN r ON r.source_file = f.path GROUP BY ALL
"""


def overlapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that share at least half of their lines, whose rows would load twice."""
    return overlap.overlapping_files(_rows(spark, folder))


OVERLAPPING_FILES_SQL = f"""
WITH l AS (SELECT DISTINCT source_file AS f, to_json([{', '.join(ATTRIBUTES)}]) AS line FROM applicant_rows),
n AS (SELECT f, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.f AS path_a, b.f AS path_b, count(*) AS shared FROM l a JOIN l b ON a.line = b.line AND a.f < b.f GROUP BY 1, 2)
SELECT path_a, path_b, a.n AS lines_a, b.n AS lines_b, shared AS shared_lines, shared / (a.n + b.n - shared) AS similarity
FROM p JOIN n a ON a.f = path_a JOIN n b ON b.f = path_b WHERE 2 * shared >= a.n + b.n - shared
"""
