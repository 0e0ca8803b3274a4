"""Exact top-k search by inner product with MaxScore pruning.

The terms of a query are its vector's components. In each shard of candidates a
term's contributions lie between two bounds. Terms that cannot lift a row into the
result by themselves are non-essential: all rows are scored on the essential terms
only, and the others are probed, strongest first, for rows that can still compete
with the lowest score of the result so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 4096
QUERY_ROWS = 256
TASK_QUERIES = 4096
STRIDE = 1024
PROBES = 8
_EXACT = 2.0**24


def _pack(size: int):
    """Rows ``(id, vector)`` as blocks of ``size`` rows: ids, and vectors padded with zeros."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lists = part.column("vector")
                lengths = np.diff(lists.offsets.to_numpy())
                table = np.zeros((len(lengths), max(1, lengths.max())))
                table[np.arange(table.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                ids = part.column("id").to_numpy().astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([ids], pa.binary()), pa.array([table.astype("<f8").tobytes()], pa.binary())], ["ids", "vectors"])

    return pack


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(vectors, "<f8").reshape(len(found), -1)


class Best:
    """The best ``k`` rows so far of each query of a block; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a shard's rows."""
        width = min(vectors.shape[1], self.vectors.shape[1])
        low, high = vectors[:, :width].min(0), vectors[:, :width].max(0)
        largest = np.abs(self.vectors[:, :width]).max(0, initial=0) @ np.maximum(np.abs(low), np.abs(high))
        kind = np.float32 if largest < _EXACT else np.float64  # whole numbers stay exact either way
        postings = np.ascontiguousarray(vectors[:, :width].T, kind)
        for nth, query in enumerate(self.vectors[:, :width]):
            ends = np.stack([query * low, query * high])
            least, gain = ends.min(0), np.ptp(ends, axis=0)
            terms = np.argsort(-gain)
            # What the terms from each place on can add to a row beyond its least score.
            rest = np.r_[np.cumsum(gain[terms][::-1])[::-1], 0.0]
            for at in range(0, len(ids), STRIDE):
                self._take(nth, ids[at : at + STRIDE], postings[:, at : at + STRIDE], query.astype(kind), terms, least, rest)

    def _take(self, nth: int, ids: np.ndarray, postings: np.ndarray, query: np.ndarray, terms: np.ndarray, least: np.ndarray, rest: np.ndarray) -> None:
        scores, best = self.found[nth]
        bar = scores[-1] if len(scores) == self.k else -np.inf
        floor = least.sum()
        if floor + rest[0] < bar:
            return
        # Every term is essential where even the least possible score reaches the bar.
        essential = min(int(np.searchsorted(-rest, floor - bar, "right")), len(terms)) if np.isfinite(bar) else len(terms)
        used = terms[:essential]
        partial = query[used] @ postings[used] if essential else np.zeros(len(ids), postings.dtype)
        rows = np.flatnonzero(ids != self.ids[nth])
        partial = partial[rows]
        while True:
            # The others' least scores are in the bound, and their gain on top.
            bound = least[terms[essential:]].sum() + rest[essential]
            keep = partial + bound >= bar
            rows, partial = rows[keep], partial[keep]
            if essential == len(terms) or not len(rows):
                break
            used = terms[essential : essential + PROBES]
            partial = partial + query[used] @ postings[np.ix_(used, rows)]
            essential = min(essential + PROBES, len(terms))
        if len(rows):
            scores, best = np.r_[scores, partial.astype(np.float64)], np.r_[best, ids[rows]]
            order = np.lexsort([best, -scores])[: self.k]
            self.found[nth] = scores[order], best[order]


def _search(k: int):
    """Search pairs of a query block and a shard. A block keeps its results from shard
    to shard, so each task returns ``k`` rows for a query at most."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[bytes, Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, queries, ids, vectors = (batch.column(c)[i].as_buffer() for c in range(4))
                key = query_ids.to_pybytes() + queries.to_pybytes()[:64]
                if key not in blocks:
                    blocks[key] = Best(*_unpack(query_ids.to_pybytes(), queries.to_pybytes()), k)
                blocks[key].search(*_unpack(ids, vectors))
        for block in blocks.values():
            sizes = [len(s) for s, _ in block.found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(block.ids, sizes)),
                    pa.array(np.concatenate([i for _, i in block.found]), pa.int64()),
                    pa.array(np.concatenate([s for s, _ in block.found]).astype(np.int64)),
                ],
                ["query_id", "id", "score"],
            )

    return search


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold ``id_col`` (long) and ``vector_col`` (whole numbers; scores are
    exact below 2^53). Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``.
    Equal scores go to the smaller id. A query never finds rows of its own id, and
    fewer candidates give fewer rows. The shorter of two vectors counts as ending in
    zeros. Rows with a null id, vector or component take no part, and a query row that
    is repeated counts once.

    Blocks of queries meet blocks of candidates, so memory is bounded by the blocks
    and no row is paired with another outside them.
    """

    def rows(df: DataFrame) -> DataFrame:
        whole = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("vector"))
        return whole.filter("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")

    kind = "ids binary, vectors binary"
    asked = rows(queries).dropDuplicates(["id"])
    tasks = -(-asked.count() // TASK_QUERIES) or 1
    blocks = asked.repartition(tasks).mapInArrow(_pack(QUERY_ROWS), kind).toDF("query_ids", "queries").checkpoint()
    shards = rows(vectors).mapInArrow(_pack(SHARD_ROWS), kind).checkpoint()
    found = blocks.crossJoin(shards).mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
