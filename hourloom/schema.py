"""Schemas of the loan-applicant data and the presets the operators use.

Landed CSV files hold a row number followed by eleven applicant attributes,
all as text. The typed target table holds the same eleven attributes with
numeric types and nothing else: no key, no time and no lineage column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven applicant attributes, in target-table order.
ATTRIBUTES: tuple[str, ...] = (
    "serious_dlqin2yrs",
    "revolving_utilization_of_unsecured_lines",
    "age",
    "number_of_time30_59_days_past_due_not_worse",
    "debt_ratio",
    "monthly_income",
    "number_of_open_credit_lines_and_loans",
    "number_of_times90_days_late",
    "number_real_estate_loans_or_lines",
    "number_of_time60_89_days_past_due_not_worse",
    "number_of_dependents",
)

LABEL = "serious_dlqin2yrs"
UTILIZATION = "revolving_utilization_of_unsecured_lines"
INCOME = "monthly_income"
DEPENDENTS = "number_of_dependents"
AGE = "age"
OPEN_LINES = "number_of_open_credit_lines_and_loans"
PROPERTY_LOANS = "number_real_estate_loans_or_lines"

# Zero-padded folder values of the landing hour, kept as text.
HOUR_PARTS: tuple[str, ...] = ("yyyy", "mm", "dd", "hh")

ROW_NO = "row_no"
SOURCE_FILE = "source_file"

# Intended Spark type of every attribute in the typed table.
TARGET_TYPES: dict[str, T.DataType] = {
    name: T.IntegerType() for name in ATTRIBUTES
}
TARGET_TYPES[LABEL] = T.ByteType()
TARGET_TYPES[UTILIZATION] = T.FloatType()
TARGET_TYPES["debt_ratio"] = T.FloatType()

FLOAT_ATTRIBUTES: tuple[str, ...] = tuple(
    c for c in ATTRIBUTES if isinstance(TARGET_TYPES[c], T.FloatType)
)

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, TARGET_TYPES[c], True) for c in ATTRIBUTES]
)

# Landed CSV files, read by position: the header names are ignored.
CSV_SCHEMA = T.StructType(
    [T.StructField(ROW_NO, T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ATTRIBUTES]
)

# The raw table: the CSV columns plus the hour folder values.
RAW_SCHEMA = T.StructType(
    CSV_SCHEMA.fields + [T.StructField(p, T.StringType(), True) for p in HOUR_PARTS]
)

# Typed rows stored by hour: the attributes, then the hour folder values.
PARTITIONED_TYPED_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields + [T.StructField(p, T.StringType(), True) for p in HOUR_PARTS]
)

# Columns with discrete counts whose frequencies the analysis inspects.
COUNT_COLUMNS: tuple[str, ...] = (OPEN_LINES, PROPERTY_LOANS, DEPENDENTS)

# Late-payment columns with the days one late event takes at least.
LATE_PAYMENT_DAYS: dict[str, int] = {
    "number_of_time30_59_days_past_due_not_worse": 30,
    "number_of_time60_89_days_past_due_not_worse": 60,
    "number_of_times90_days_late": 90,
}
LATE_PAYMENT_HORIZON_DAYS = 730

# Plausible value ranges: an applicant is at least one year old.
RANGE_BOUNDS: dict[str, tuple[float | None, float | None]] = {AGE: (1.0, None)}

# The marker the ingest job treats as a missing value.
MISSING_MARKER = "NA"


def type_name(dtype: T.DataType) -> str:
    """Short SQL name of a Spark type, such as ``tinyint`` or ``float``."""
    return dtype.simpleString()


def quote(name: str) -> str:
    """Backtick-quote a column name for Spark SQL expressions."""
    return "`" + name.replace("`", "``") + "`"
