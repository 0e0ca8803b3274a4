"""A document quality classifier on random-indexing word vectors.

Every word has a sparse random index vector; a word's vector is the sum of the
index vectors found around it in the whole corpus. Words share a fixed number of
rows by hash, so the table has one size for any vocabulary. A document is the
pooled vectors of its words, scored by a small network with two layers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.frames import small_batches, utf8

ROWS, DIMS, NONZERO, BLOCK_ROWS, REACH = 1 << 15, 32, 4, 128, 2
TRAIN_ROWS = 20_000
THRESHOLD = 0.3
BATCH_BYTES = 1 << 19
_PRIME = 0x9E3779B97F4A7C15


@cache
def _byte_classes() -> np.ndarray:
    """White space 0, lower-case and non-ASCII characters 1, capitals 2, digits 3, other signs 4."""
    chars = [chr(b) for b in range(128)]
    kinds = [0 if c in " \t\n\v\f\r\0" else 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 for c in chars]
    return np.array(kinds + [1] * 128, np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@cache
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_PRIME, n), _powers(pow(_PRIME, -1, 1 << 64), n)


def word_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vector row and text number of each word of ``texts``. A word is a run of
    characters of one class, so ``really!!`` gives ``really`` and ``!!``."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kinds = _byte_classes()[data]
    edges = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]])
    ends = np.r_[edges[1:], len(data)]
    word = kinds[edges] != 0
    starts, ends = edges[word], ends[word]
    powers, inverse = _power_tables(1 << (len(data) - 1).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])]
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(29)
    rows = (hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    return rows, np.searchsorted(firsts, starts, "right") - 1


@cache
def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each row's index vector is not zero, and its signs there."""
    random = np.random.default_rng(42)
    at = np.argsort(random.random((ROWS, DIMS)), axis=1)[:, :NONZERO]
    return at, random.choice([-1.0, 1.0], (ROWS, NONZERO))


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors over a task's documents, in blocks of rows."""
    at, signs = index_vectors()
    total = np.zeros(ROWS * DIMS)
    for batch in small_batches(batches, "text", BATCH_BYTES):
        rows, owner = word_rows(utf8(batch.column("text")))
        for step in range(1, REACH + 1):
            near = owner[step:] == owner[:-step]
            left, right = rows[:-step][near], rows[step:][near]
            to, source = np.r_[left, right], np.r_[right, left]
            cells = (to[:, None] * DIMS + at[source]).ravel()
            total += np.bincount(cells, signs[source].ravel(), ROWS * DIMS)
    blocks = total.astype("<i8").reshape(-1, BLOCK_ROWS * DIMS)
    filled = np.flatnonzero(blocks.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([blocks[i].tobytes() for i in filled], pa.binary())], ["block", "sums"])


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist(), strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums, "<i8")
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["block", "sums"]
    )


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of length 1 for all word rows, from every document of ``docs``. Rows
    without words stay zero. The driver receives one table of fixed size."""
    kind = "block long, sums binary"
    sums = docs.select(docs[text_col].alias("text")).mapInArrow(_gather, kind).repartition("block").mapInArrow(_add_up, kind)
    vectors = np.zeros((ROWS // BLOCK_ROWS, BLOCK_ROWS * DIMS))
    for row in sums.collect():
        vectors[row["block"]] = np.frombuffer(row["sums"], "<i8")
    vectors = vectors.reshape(ROWS, DIMS)
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """A row for each text: mean and spread of its word vectors, how alike neighbouring
    words are, and the logarithm of its length. A text without words is all zero."""
    rows, owner = word_rows(texts)
    out = np.zeros((len(texts), 2 * DIMS + 2), np.float32)
    if not len(rows):
        return out
    firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    n = np.diff(np.r_[firsts, len(rows)])[:, None]
    found = vectors[rows]
    mean = np.add.reduceat(found, firsts) / n
    spread = np.sqrt(np.maximum(np.add.reduceat(found * found, firsts) / n - mean * mean, 0))
    alike = np.r_[(found[1:] * found[:-1]).sum(1), np.float32(0)]
    alike[np.r_[firsts[1:] - 1, len(rows) - 1]] = 0
    out[owner[firsts]] = np.hstack([mean, spread, np.add.reduceat(alike, firsts)[:, None] / n, np.log1p(n)])
    return out


@dataclass
class Network:
    """Two layers over standardized features, with a temperature for its probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40) -> Network:
    """Fit by Adam on four fifths of the rows; the rest chooses the epoch and the
    temperature. With one class only, or no rows, every score is that class or 1."""
    features, labels = features.astype(np.float64), labels.astype(np.float64)
    width = features.shape[1]
    random = np.random.default_rng(7)
    if len(set(labels.tolist())) < 2:
        level = 30.0 if not len(labels) or labels[0] else -30.0
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(level)])
    order = random.permutation(len(labels))
    held, fit = order[: len(order) // 5], order[len(order) // 5 :]
    held = held if len(held) else fit
    weights = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    net = Network(features[fit].mean(0), features[fit].std(0) + 1e-6, weights)
    x, y = (features[fit] - net.centre) / net.scale, labels[fit]
    moments, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    best = (np.inf, weights)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            w1, b1, w2, b2 = net.weights
            inner = np.tanh(x[part] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[part]) / len(part)
            back = error[:, None] * w2 * (1 - inner * inner)
            slopes = [x[part].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope * slope
                move = moments[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
                net.weights[i] = net.weights[i] - 0.003 * move
        if (loss := _loss(net.logits(features[held]), labels[held])) < best[0]:
            best = (loss, list(net.weights))
    net.weights = best[1]
    logits = net.logits(features[held])
    net.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(logits / t, labels[held])))
    return net


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, train_rows: int) -> Callable[[pa.Array], np.ndarray]:
    """Learn from ``docs`` and ``labels``, and return the function that scores a column of texts in a task."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_col))
    known = (
        labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(train_rows)
    )

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            pooled = pool(utf8(batch.column("text")), vectors.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in pooled], pa.binary())], ["label", "pooled"])

    sample = rows.join(F.broadcast(known), "id").select("text", "label").mapInArrow(features, "label double, pooled binary").toPandas()
    pooled = np.frombuffer(b"".join(sample["pooled"]), np.float32).reshape(len(sample), 2 * DIMS + 2)
    order = np.lexsort([*pooled.T[:3], sample["label"]])
    net = train(pooled[order], sample["label"].to_numpy()[order])
    return lambda texts: net.probabilities(pool(utf8(texts), vectors.value))


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", train_rows: int = TRAIN_ROWS
) -> DataFrame:
    """``(id_col, score double)`` for every row of ``docs``: how likely its label is 1.

    Word vectors come from all texts. The network learns from at most ``train_rows``
    labelled documents, chosen by a hash of their ids; ``labels`` holds ``id_col`` and
    ``label_col`` (0 or 1, nulls ignored). Only the text counts for a score. A null
    text is scored as an empty one, repeated rows stay repeated, and an empty table
    gives no rows.
    """
    scores = fit(docs, labels, id_col, text_col, label_col, train_rows)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores(batch.column("text")), pa.float64())], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = THRESHOLD,
    train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """The documents of ``docs`` that score ``threshold`` or more, unchanged. Each row is
    judged by its own text where it stands, so nothing is shuffled for it."""
    scores = fit(docs, labels, id_col, text_col, label_col, train_rows)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, BATCH_BYTES):
            yield batch.filter(pa.array(scores(batch.column(text_col)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
