"""How strongly pairs of columns move together, by value and by rank.

A pair's ranks count only the rows where both columns have a value. They differ from
the ranks over all rows only where the other column has gaps, so each distinct value
gets one rank for all rows and one for each column with gaps.

The ranks of a column with few values are sent to every task. The rows are shuffled once for
each column with many values: cut points deal them out by value, and each group of
neighbouring values is ranked by itself, after all the rows that lie before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ranks of a column with no more values than this, about, are sent to every task.
FEW_VALUES = 100_000
# Rows that are ranked together in any other column, about.
ROWS_TOGETHER = 50_000

# Sums over a part of the rows, for two columns x and y: means, and products of the distances from them.
SUMS = ("x", "y", "xx", "yy", "xy")
PARTS = ["n", "low_x", "high_x", "low_y", "high_y", *[f"value_{s}" for s in SUMS], *[f"rank_{s}" for s in SUMS]]


def _few_ranks(rows: DataFrame, few: Sequence[int], gaps: Sequence[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The sorted values of each of the columns ``few``, and their mean ranks in each slot."""
    if not few:
        return {}
    named = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"v{i}").alias("value")) for i in few])
    present = [F.lit(1).alias("n0"), *[F.col(f"v{g}").isNotNull().cast("int").alias(f"n{s}") for s, g in enumerate(gaps, 1)]]
    cells = rows.select(*present, F.inline(named)).filter("value IS NOT NULL")
    counts = cells.groupBy("column", "value").agg(*[F.sum(f"n{s}") for s in range(len(present))]).toArrow()
    column, value, *n = [c.to_numpy() for c in counts.columns]
    found = {}
    for i in few:
        own = np.flatnonzero(column == i)
        own = own[np.argsort(value[own])]
        found[i] = value[own], np.array([np.cumsum(c[own]) - c[own] + (c[own] + 1) / 2 for c in n])
    return found


def _places(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where values lie: 0 before the first cut point, 1 on it, 2 behind it and so on; -1 if missing."""
    after = np.searchsorted(cuts, values)
    on = cuts[np.minimum(after, len(cuts) - 1)] == values
    return np.where(np.isnan(values), -1, 2 * after + on)


def _count_places(cuts: dict[int, np.ndarray], gaps: Sequence[int]):
    """Counts the rows of a task by column and place, in each slot; the last place has the missing values."""

    def count(batches):
        import pyarrow as pa

        found = {i: np.zeros((len(gaps) + 1, 2 * len(c) + 2)) for i, c in cuts.items()}
        for batch in batches:
            cells = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            present = [None, *[~np.isnan(cells[g]) for g in gaps]]
            for i, counts in found.items():
                places = _places(cells[i], cuts[i]) % counts.shape[1]
                for s, weights in enumerate(present):
                    counts[s] += np.bincount(places, weights, counts.shape[1])
        for i, counts in found.items():
            size = counts.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, i)), pa.array(np.arange(size)), *map(pa.array, counts)], ["column", "place", *[f"n{s}" for s in range(len(counts))]])

    return count


def _deal_out(i: int, cuts: np.ndarray, counts: np.ndarray):
    """Adds the place of ``v{i}`` to each row, and a share: rows of one frequent value need not stay together."""
    shares = np.where(np.arange(counts.shape[1]) % 2, 1 + counts[0] // ROWS_TOGETHER, 1).astype("int64")

    def deal(batches):
        import pyarrow as pa

        for batch in batches:
            places = _places(batch.column(i).to_numpy(zero_copy_only=False), cuts)
            extra = [pa.array(places), pa.array(np.arange(len(places)) % shares[places])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "place", "share"])

    return deal


def _rank_place(i: int, gaps: Sequence[int], counts: np.ndarray):
    """Adds the mean rank of ``v{i}`` in each slot to the rows of one place."""
    before = np.cumsum(counts, axis=1) - counts

    def rank(rows):
        import pyarrow as pa

        place = rows["place"][0].as_py()
        rows = rows.drop_columns(["place", "share"])
        same = np.unique(rows[f"v{i}"].to_numpy(), return_inverse=True)[1]
        for s in range(len(counts)):
            if place % 2:
                ranks = np.full(len(same), before[s, place] + (counts[s, place] + 1) / 2)
            else:
                n = np.bincount(same, ~np.isnan(rows[f"v{gaps[s - 1]}"].to_numpy()) if s else None)
                ranks = (before[s, place] + np.cumsum(n) - n + (n + 1) / 2)[same]
            rows = rows.append_column(f"r{i}_{s}", pa.array(ranks))
        return rows

    return rank


def _rank_many(rows: DataFrame, many: Sequence[int], gaps: Sequence[int], total: int) -> DataFrame:
    """``rows`` with ``r{i}_{s}``, the rank in slot s, for each of the columns ``many``."""
    if not many:
        return rows
    parts = 1 + total // ROWS_TOGETHER
    at = [k / parts for k in range(1, parts)] or [0.5]
    found = rows.agg(*[F.percentile_approx(f"v{i}", at, 10 * parts) for i in many]).first()
    cuts = {i: np.unique(c) for i, c in zip(many, found, strict=True)}
    slots = [f"n{s}" for s in range(len(gaps) + 1)]
    counted = rows.mapInArrow(_count_places(cuts, gaps), f"column long, place long, {', '.join(f'{n} double' for n in slots)}")
    sums = counted.groupBy("column", "place").agg(*[F.sum(n) for n in slots]).collect()
    for i in many:
        counts = np.array([r[2:] for r in sorted(r for r in sums if r[0] == i)]).T
        schema = ", ".join(f"{c} double" for c in rows.columns)
        dealt = rows.mapInArrow(_deal_out(i, cuts[i], counts), f"{schema}, place long, share long")
        ranks = ", ".join(f"r{i}_{s} double" for s in range(len(slots)))
        rows = dealt.groupBy("place", "share").applyInArrow(_rank_place(i, gaps, counts), f"{schema}, {ranks}")
    return rows


def _sums(x: np.ndarray, y: np.ndarray, middle_x: float, middle_y: float) -> tuple[float, ...]:
    """``SUMS``, the means as distances from given middles, which keeps later sums exact."""
    x, y = x - middle_x, y - middle_y
    mean_x, mean_y = x.mean(), y.mean()
    x, y = x - mean_x, y - mean_y
    return mean_x, mean_y, x @ x, y @ y, x @ y


def _pair_sums(slot: Sequence[int], few: dict[int, tuple[np.ndarray, np.ndarray]], middles: Sequence[float], middle_rank: float):
    """Turns batches of rows (values, then the ranks of columns with many) into ``PARTS`` for each pair of columns."""
    width = len(slot)

    def sums(batches):
        import pyarrow as pa

        for batch in batches:
            cells = {name: c.to_numpy(zero_copy_only=False) for name, c in zip(batch.schema.names, batch.columns, strict=True)}
            values, found = [cells[f"v{i}"] for i in range(width)], []
            at = {i: np.minimum(np.searchsorted(known, values[i]), len(known) - 1) for i, (known, _) in few.items()}
            rank = lambda i, s, rows: few[i][1][s][at[i][rows]] if i in few else cells[f"r{i}_{s}"][rows]
            known = [~np.isnan(v) for v in values]
            for a, b in combinations(range(width), 2):
                both = known[a] & known[b]
                if not both.any():
                    continue
                x, y = values[a][both], values[b][both]
                rank_x, rank_y = rank(a, slot[b], both), rank(b, slot[a], both)
                with np.errstate(all="ignore"):
                    by_value = _sums(x, y, middles[a], middles[b])
                found.append((a, b, len(x), x.min(), x.max(), y.min(), y.max(), *by_value, *_sums(rank_x, rank_y, middle_rank, middle_rank)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, "float64")) for c in zip(*found, strict=True)], ["a", "b", *PARTS])

    return sums


def _correlation(kind: str) -> Column:
    """Linear correlation from the sums of all parts, null where a side is constant."""
    mean = lambda s: F.col(f"{kind}_{s}")
    about = lambda s, t: F.sum(f"{kind}_{s}{t}") + F.sum(F.col("n") * mean(s) * mean(t)) - F.sum(F.col("n") * mean(s)) * F.sum(F.col("n") * mean(t)) / F.sum("n")
    varies = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    ratio = F.try_divide(about("x", "y"), F.sqrt(about("x", "x")) * F.sqrt(about("y", "y")))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, n, pearson, spearman)`` for each pair of numeric ``columns``.

    Only the ``n`` rows count where both values are present (neither null nor NaN),
    repeated rows each time. ``spearman`` correlates ranks, equal values sharing their
    mean rank. Both are null for fewer than two rows or a constant column.
    """
    width = len(columns)
    value = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) + F.lit(0.0) for c in columns]
    rows = df.select(*[v.alias(f"v{i}") for i, v in enumerate(value)])
    finite = [F.when(F.abs(f"v{i}") < float("inf"), F.col(f"v{i}")) for i in range(width)]
    distinct = [F.approx_count_distinct(f"v{i}") for i in range(width)]
    known = rows.agg(F.count("*"), *[F.count(f"v{i}") for i in range(width)], *[F.avg(v) for v in finite], *distinct).first()
    gaps = [i for i in range(width) if known[i + 1] < known[0]]
    slot = [gaps.index(i) + 1 if i in gaps else 0 for i in range(width)]
    many = [i for i in range(width) if known[2 * width + 1 + i] > FEW_VALUES]
    few = _few_ranks(rows, [i for i in range(width) if i not in many], gaps)
    sums = _pair_sums(slot, few, [m or 0.0 for m in known[width + 1 : 2 * width + 1]], known[0] / 2)
    parts = _rank_many(rows, many, gaps, known[0]).mapInArrow(sums, ", ".join(f"{c} double" for c in ["a", "b", *PARTS]))
    found = parts.groupBy(F.col("a").cast("int").alias("a"), F.col("b").cast("int").alias("b")).agg(
        F.sum("n").cast("long").alias("n"), _correlation("value").alias("pearson"), _correlation("rank").alias("spearman")
    )
    names = [(i, j, columns[i], columns[j]) for i, j in combinations(range(width), 2)]
    every = df.sparkSession.createDataFrame(names, "a int, b int, column_a string, column_b string")
    return every.join(found, ["a", "b"], "left").select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman")
