"""Column expressions that clean and convert the vendors' attribute text.

Everything here returns a ``Column`` built from Spark's own functions, so the
conversion stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.schema import MISSING_MARKER

# An ASCII decimal number: optional sign, digits with an optional point,
# optional exponent. ``1e+05``, ``-2.5``, ``.5`` and ``5.`` all qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same number in parts: sign, digits before the point without leading zeros,
# digits behind it, exponent.
NUMBER_PARTS = r"^ *([+-]?)0*([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"

# More digits than any integral type has.
_TOO_LONG = 20

# Wide enough for any integer the target columns can hold, with room for
# fractions that still round into range.
_EXACT_DECIMAL = T.DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """True when a raw value is null, empty text or contains the marker.

    The marker match is a case-sensitive substring test, as in the ingest job:
    ``NA``, ``NAN`` and ``xNAy`` are missing; ``na``, ``NaN`` and ``N/A`` are not.
    """
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.contains(marker)


def marker_to_null(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Null when the text contains the marker, otherwise the text unchanged."""
    c = _col(c)
    return F.when(~c.contains(marker) | c.isNull(), c)


def numeric_text(c: Column | str) -> Column:
    """The value with ASCII spaces trimmed when it reads as a decimal number.

    Null for missing values and for anything that is not an ASCII decimal
    number: words, thousands separators, full-width digits, no-break spaces.
    """
    c = _col(c)
    t = F.trim(c)
    return F.when(~is_missing(c) & t.rlike(DECIMAL_PATTERN), t)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once and out of the generated code, which
    such rare steps would make too large to compile."""
    return F.transform(F.array(value), use)[0]


def _rounded_by_digits(c: Column) -> Column:
    """A decimal number of any length and exponent, rounded half away from zero.

    The exponent moves the point through the digits first; only then is anything
    cut, so no earlier rounding can tip the last digit. Null when it is too large.
    """

    def parts(text: Column) -> Column:
        names = ("sign", "whole", "fraction", "power")
        return F.struct(*[F.regexp_extract(text, NUMBER_PARTS, i + 1).alias(n) for i, n in enumerate(names)])

    def point(p: Column) -> Column:
        far = F.when(p["power"].startswith("-"), -(10**9)).otherwise(10**9)
        exponent = F.when(p["power"] == "", 0).otherwise(F.coalesce(p["power"].try_cast("int"), far)).cast("long")
        known = F.ltrim(F.concat(p["whole"], p["fraction"]), F.lit("0"))
        after = F.length(known) - F.length(p["fraction"]) + exponent
        return F.struct(p["sign"].alias("sign"), known.alias("known"), after.alias("point"))

    def rounded(n: Column) -> Column:
        places = F.least(F.greatest(n["point"], F.lit(0)), F.lit(_TOO_LONG)).cast("int")
        digits = F.rpad(F.substr(n["known"], F.lit(1), places), places, F.lit("0"))
        integer = F.concat(F.lit("0"), digits).cast("decimal(38,18)")
        up = F.when((n["point"] >= 0) & (F.substr(n["known"], places + 1, F.lit(1)) >= "5"), 1).otherwise(0)
        value = F.when(n["known"] == "", F.lit(0)).when(n["point"] < _TOO_LONG, integer + up)
        return value * F.when(n["sign"] == "-", -1).otherwise(1)

    return _let(_let(_let(c, parts), point), rounded)


def to_target(c: Column | str, dtype: T.DataType) -> Column:
    """Convert raw text to an integral or floating target type, or null.

    Integers round half away from zero (2.5 gives 3, -2.5 gives -3) and must
    fit the type; floats take the nearest value and must be finite.
    """
    t = numeric_text(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        v = t.try_cast(dtype)
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf")).cast(dtype)), v)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        c = _col(c)
        plain = (F.length(c) <= 18) & ~c.contains("e") & ~c.contains("E")
        short = F.round(numeric_text(F.when(plain, c)).try_cast(_EXACT_DECIMAL), 0)
        return F.when(plain, short).when(t.isNotNull(), _rounded_by_digits(c)).try_cast(dtype)
    raise ValueError(f"unsupported target type {dtype.simpleString()}")


def conversion_fails(c: Column | str, dtype: T.DataType) -> Column:
    """True when a value is present but does not convert."""
    return ~is_missing(c) & to_target(c, dtype).isNull()
