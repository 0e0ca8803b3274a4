"""The smallest sets of columns that tell all rows of a table apart."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 100_000
SETS_PER_PASS = 16


def smallest_sets(agreeing: Iterable[int], width: int) -> list[int]:
    """The smallest sets of columns, as bits, that are not part of any set in ``agreeing``."""
    found = [1 << i for i in range(width)]
    for agreed in agreeing:
        others = [1 << i for i in range(width) if not agreed >> i & 1]
        kept = [s for s in found if s & ~agreed]
        grown = {s | bit for s in found if not s & ~agreed for bit in others}
        found = kept + [s for s in grown if not any(k & s == k for k in kept)]
    return sorted(found, key=lambda s: (s.bit_count(), s))


def agreeing_in(rows: DataFrame, common: int) -> DataFrame:
    """``rows`` without most of those that differ from every other row in the ``common`` columns.
    Only hashes of these columns are compared, so a few such rows may stay."""
    hashed = rows.withColumn("__hash", F.xxhash64(*[c for i, c in enumerate(rows.columns) if common >> i & 1]))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__hash")
    return hashed.join(shared, "__hash", "left_semi").drop("__hash")


def agreements(rows: DataFrame, sets: Sequence[int]) -> set[int]:
    """For distinct rows that agree in all columns of one of ``sets``: in which columns they agree.
    There are no more answers than sets of columns. Where the sets have columns in common, only
    rows that agree in these are compared further."""
    columns = rows.columns
    if common := reduce(and_, sets):
        rows = agreeing_in(rows, common)
    alike = [F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count(F.lit(1))) for c in columns]
    agreed = sum((F.when(same, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, same in enumerate(alike)), F.lit(0).cast("long"))
    named = [[F.col(c) for i, c in enumerate(columns) if s >> i & 1] for s in sets]
    used = [F.col(c) for i, c in enumerate(columns) if any(s >> i & 1 for s in sets)]
    groups = rows.groupingSets(named, *used).agg(F.count(F.lit(1)).alias("__rows"), agreed.alias("__agreed"))
    return {r[0] for r in groups.where("__rows > 1").select("__agreed").distinct().collect()}


def with_common_column(sets: Sequence[int], width: int) -> list[int]:
    """Those of ``sets`` that have the column which most of them have."""
    column = max((1 << i for i in range(width)), key=lambda bit: sum(1 for s in sets if s & bit))
    return [s for s in sets if s & column]


def row_identifiers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_names`` (joined by commas, in the order of ``columns``) and ``column_count`` of every
    set of columns in which no two different rows agree and of which no part does the same.

    Equal rows count once; nulls are equal to each other, and so are NaNs. With one row or none,
    each single column is such a set. At most 62 columns.

    Two rows that agree in some columns rule out every set made of these only. Such rows are
    first looked for among ``SAMPLE_ROWS`` rows, which leaves few sets to try on the whole table;
    every set returned has been tried there. Sets are tried there together with others that share
    a column, so that most rows are told apart before they are compared set by set.
    """
    rows = df.select(*columns).distinct().checkpoint()
    agreeing: set[int] = set()
    for part in (rows.limit(SAMPLE_ROWS).checkpoint(), rows):
        passed: set[int] = set()
        while left := [s for s in smallest_sets(agreeing, len(columns)) if s not in passed]:
            if part is rows:
                left = with_common_column(left, len(columns))
            left = left[:SETS_PER_PASS]
            agreeing |= agreements(part, left)
            passed |= {s for s in left if all(s & ~a for a in agreeing)}
    found = [(",".join(c for i, c in enumerate(columns) if s >> i & 1), s.bit_count()) for s in smallest_sets(agreeing, len(columns))]
    return df.sparkSession.createDataFrame(found, "column_names string, column_count int")
