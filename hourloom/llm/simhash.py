"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Each document gets a 64-bit fingerprint of its word shingles. A fingerprint is
cut into three segments of 22, 21 and 21 bits. The perfect binary Golay code
(23, 12) gives each segment up to six keys: the codeword numbers of the segment
itself and of every word one bit away. Two segments that differ in at most two
bits have a word between them that is one bit at most from either, so they share
a key. If two fingerprints differ in at most four bits, two of the three
segments together hold at most two of them; joining on the keys of each pair of
segments therefore meets every such pair, and the bit count confirms it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.components import connected
from hourloom.llm.frames import matching_rows, row_key, small_batches, utf8

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
CROWD = 4096
_BLOCK = 1 << 16


def fingerprint(text: bytes, width: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the XXH64 hashes
    (seed 42) of its word shingles have it. Words are split at ASCII white space
    and A-Z count as a-z. A text of fewer words is one shingle; without words the
    fingerprint is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(words) - width + 1)]
    ends = ends[min(width, len(words)) - 1 :]
    view, digest, counts = memoryview(joined), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([digest(view[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """``(id_col, fingerprint long)`` for every row of ``docs``; a null text counts as empty."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            marks = pa.array([fingerprint(t, width) for t in utf8(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), marks], ["id", "fingerprint"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern (three bits at most) of each syndrome."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        single.append(rest)
    errors = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            errors[syndrome] = sum(1 << b for b in bits)
    return np.array(single), errors


def segment_keys(segment: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers (n x 6) of each segment and of its neighbours at one bit, and which of them count."""
    single, errors = _golay()
    syndrome = np.zeros(len(segment), np.int64)
    for b in range(bits):
        syndrome ^= (segment >> b & 1) * single[b]
    codes = np.empty((len(segment), bits + 1), np.int64)
    codes[:, bits] = (segment ^ errors[syndrome]) >> 11
    for b in range(bits):
        codes[:, b] = (segment ^ (1 << b) ^ errors[syndrome ^ single[b]]) >> 11
    codes.sort(axis=1)
    first = np.ones(codes.shape, bool)
    first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    order = np.argsort(~first, axis=1, kind="stable")[:, :6]
    return np.take_along_axis(codes, order, 1), np.take_along_axis(first, order, 1)


def _emit_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            marks = batch.column("fingerprint").slice(at, 8192).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = marks.view(np.uint64)
            parts = [segment_keys((bits >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64), n) for low, n in SEGMENTS]
            for pair, ((a, a_ok), (b, b_ok)) in enumerate(combinations(parts, 2)):
                ok = a_ok[:, :, None] & b_ok[:, None, :]
                keys = (a[:, :, None] << 12 | b[:, None, :]) + (pair << 24)
                row = np.broadcast_to(marks[:, None, None], ok.shape)
                yield pa.RecordBatch.from_arrays([pa.array(keys[ok]), pa.array(row[ok])], ["key", "fingerprint"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few as hold the same groups together: each node with the least node of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (root[u] != root[v]).any():
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _near_pairs(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of equal key (rows are sorted by key) that differ in few bits."""
    at, step = np.arange(len(keys)), 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return
        hit = at[np.bitwise_count((marks[at] ^ marks[at + step]).view(np.uint64)) <= max_bits]
        if len(hit):
            yield marks[hit], marks[hit + step]
        step += 1


def _edges(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
    return pa.RecordBatch.from_arrays([pa.array(a), right], ["a", "b"])


def _link_buckets(max_bits: int, crowd: int):
    """Compare the fingerprints of each key, read in key order. A key with more
    than ``crowd`` of them is not compared pair by pair: its fingerprints come
    back alone (``b`` null), for the search by midpoints."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        keys = marks = np.empty(0, np.int64)
        full, size = None, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column("key").to_numpy()])
                marks = np.concatenate([marks, batch.column("fingerprint").to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            crowded = sizes > crowd
            crowded[0] |= full == keys[0]
            full = keys[-1] if crowded[-1] else None
            alone = np.repeat(crowded, sizes)
            if alone.any():
                yield _edges(np.unique(marks[alone]), None)
            done = starts[-1] if batch is not None and full is None else len(keys)
            rest = ~alone[:done]
            for pair in _near_pairs(keys[:done][rest], marks[:done][rest], max_bits):
                found.append(pair)
                size += len(pair[0])
                if size > 1 << 20:
                    found = [forest(*map(np.concatenate, zip(*found, strict=True)))]
                    size = len(found[0][0])
            keys, marks = keys[done:], marks[done:]
        if found:
            yield _edges(*forest(*map(np.concatenate, zip(*found, strict=True))))

    return link


def _emit_midpoints(max_bits: int):
    """Every word at half of ``max_bits`` from a fingerprint at most."""
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = np.array(masks, np.uint64).view(np.int64)
        for batch in batches:
            marks = batch.column("a").to_numpy()
            for at in range(0, len(marks), 256):
                part = marks[at : at + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part[:, None] ^ flips).ravel()), pa.array(np.repeat(part, len(flips)))], ["key", "a"]
                )

    return emit


def _link_midpoints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints around one midpoint are all near each other: link each with the one before."""
    last_key = last = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([last_key, batch.column("key").to_numpy()])
        marks = np.concatenate([last, batch.column("a").to_numpy()])
        same = keys[1:] == keys[:-1]
        if same.any():
            yield _edges(*forest(marks[:-1][same], marks[1:][same]))
        last_key, last = keys[-1:], marks[-1:]


def near_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``marks.fingerprint``
    at ``max_bits`` (0, 2 or 4) differing bits or fewer, directly or through each
    other. Work and rows per key stay bounded: small keys are compared pair by
    pair, and those of more than ``crowd`` fingerprints meet at their midpoints."""
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    keyed = marks.select("fingerprint").mapInArrow(_emit_keys, "key long, fingerprint long")
    found = (
        keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
        .mapInArrow(_link_buckets(max_bits, crowd), "a long, b long")
        .checkpoint()
    )
    crowds = (
        found.filter("b IS NULL").select("a").distinct()
        .mapInArrow(_emit_midpoints(max_bits), "key long, a long")
        .repartition("key").sortWithinPartitions("key", "a")
        .mapInArrow(_link_midpoints, "a long, b long")
    )
    return found.filter("b IS NOT NULL").union(crowds)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id_col, fingerprint long, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id reachable over links, the row's own
    included. Copies share a fingerprint, so a group of any size enters the search
    once. A null text counts as empty, and all empty texts form one group. Rows
    without an id get a component but never name one, so it is null where none of
    its rows has an id. Repeated rows stay repeated; an empty table gives no rows.
    """
    signed = fingerprints(docs, id_col, text_col, width).withColumnRenamed(id_col, "id").checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected(near_fingerprints(distinct, max_bits))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents of ``docs``, one row of each group of near duplicates: the one with
    the smallest id. Columns stay as they are. Rows that share an id are judged each by
    its own text, rows without an id stay only where their group has no other, and of
    rows that repeat both id and text one stays."""
    keyed = docs.select(row_key(docs, id_col, text_col).alias("key"), docs[text_col].alias("text"))
    groups = near_duplicates(keyed, "key", "text", width, max_bits).groupBy("key", "component_id").agg(F.count("*").alias("n")).checkpoint()
    repeated = groups.filter("key <=> component_id AND n > 1")
    others = groups.filter("NOT key <=> component_id OR n > 1")
    single = matching_rows(docs, others, id_col, text_col, "left_anti")
    return single.union(matching_rows(docs, repeated, id_col, text_col, "left_semi").dropDuplicates([id_col, text_col]))
