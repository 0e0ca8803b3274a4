"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is a run of documents held by one task. Its text is a sequence of word
numbers from the benchmark's vocabulary; words that no benchmark item holds can
not lie in a match, so a stretch of them is one separator. The shard is indexed
(suffix order, Burrows-Wheeler transform, wavelet tree, sampled suffix
positions), all benchmark windows are searched backwards at once, and their
occurrences are merged into spans of document words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hourloom.llm.frames import matching_rows, row_key, small_batches, utf8

WINDOW = 13
SHARD_WORDS = 1 << 20
BENCHMARK_BYTES = 4 << 20
SAMPLE = 16
END, GAP, FIRST_WORD = 0, 1, 2
_SPACE = ord(" ")
#: Lower-cases A-Z and blanks every ASCII byte that is no digit or letter.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else _SPACE for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z."""
    return text.translate(WORD_BYTES).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared
    length. ``text`` ends with ``END``, which stands nowhere else."""
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    depth = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for j in range(min(depth, n)):
        key[: n - j] |= text[j:].astype(np.int64) << (bits * (depth - 1 - j))
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    ordered, slots = key[order], np.arange(n)
    while True:
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        start = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = start
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        suffixes = order[slots]
        ordered = (rank[suffixes] << 32) | (rank[np.minimum(suffixes + depth, n)] + 1)
        by_key = np.argsort(ordered)
        order[slots], ordered = suffixes[by_key], ordered[by_key]
        depth *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the rows before ``at`` that hold ``symbol`` end in the last level."""
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Searches windows of symbols in a text and locates their occurrences."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        counts = np.bincount(text)
        self.first = np.r_[0, np.cumsum(counts)]
        symbols = np.arange(len(counts))
        self.origin = self.first[:-1] - self.tree.follow(symbols, np.zeros(len(counts), np.int64))
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_slot = np.cumsum(self.sampled) - 1

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the suffix that begins with ``symbol`` and goes on as row ``at``."""
        return self.origin[symbol] + self.tree.follow(symbol, at)

    def search(self, windows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of each window; windows are right-aligned in their rows."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last), np.int64)
        for back in range(1, windows.shape[1] + 1):
            live = np.flatnonzero((sizes >= back) & (low < high))
            symbol = windows[live, -back]
            known = symbol < len(self.origin)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: walk back to a sampled suffix, counting steps."""
        found, steps = np.empty(len(rows), np.int64), 0
        open_, at = np.arange(len(rows)), rows
        while len(open_):
            hit = self.sampled[at]
            found[open_[hit]] = self.samples[self.sample_slot[at[hit]]] + steps
            open_, at = open_[~hit], at[~hit]
            at = self.step(self.last[at], at)
            steps += 1
        return found


class Windows:
    """The distinct windows of a set of benchmark items, as word numbers, and the items of each."""

    def __init__(self, texts: list[bytes], width: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], dict[int, None]] = {}
        for item, text in enumerate(texts):
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + FIRST_WORD) for w in words(text))
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                rows.setdefault(ids[at : at + width], {})[item] = None
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.windows = np.full((len(rows), width), GAP, np.int32)
        for i, row in enumerate(rows):
            self.windows[i, width - len(row) :] = row
        self.item_ends = np.cumsum([0, *(len(x) for x in rows.values())])
        self.items = np.array([i for x in rows.values() for i in x], np.int64)


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def search_shard(symbols: np.ndarray, places: np.ndarray, owner: np.ndarray, found: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Hit words as sorted distinct ``(document, word)`` rows and sorted distinct
    ``(document, item)`` rows. ``places`` and ``owner`` give each symbol's word
    position and document."""
    none = np.empty((0, 2), np.int64)
    if not len(symbols) or not len(found.sizes):
        return none, none
    index = FmIndex(np.r_[symbols, END])
    low, high = index.search(found.windows, found.sizes)
    times = high - low
    window = np.repeat(np.arange(len(times)), times)
    if not len(window):
        return none, none
    at = index.locate(_expand(low, times))
    edge = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + found.sizes[window], -1)
    hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    pair = np.unique(np.stack([owner[at], window], 1), axis=0)
    shared = np.diff(found.item_ends)[pair[:, 1]]
    item = found.items[_expand(found.item_ends[pair[:, 1]], shared)]
    return (
        np.unique(np.stack([owner[hit], places[hit]], 1), axis=0),
        np.unique(np.stack([np.repeat(pair[:, 0], shared), item], 1), axis=0),
    )


def _spans(hits: np.ndarray) -> list[dict[str, int]]:
    """Runs of neighbouring word positions as spans, end exclusive."""
    if not len(hits):
        return []
    cut = np.flatnonzero(np.diff(hits) > 1)
    starts, ends = hits[np.r_[0, cut + 1]], hits[np.r_[cut, len(hits) - 1]] + 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)]


class Shard:
    """Documents gathered for one index."""

    def __init__(self, windows: Windows, limit: int) -> None:
        self.windows, self.limit, self.size = windows, limit, 0
        self.ids: list[object] = []
        self.marks: list[int] = []
        self.n_words: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, int]] = []

    def add(self, id_: object, mark: int, text: bytes) -> None:
        found = words(text)
        symbols = np.fromiter(map(self.windows.vocabulary.get, found, repeat(GAP)), np.int32, len(found))
        known = symbols != GAP
        places = np.flatnonzero(known | np.r_[False, known[:-1]])
        self.parts.append((symbols[places], places, len(self.ids)))
        self.size += len(places) + 1
        self.ids.append(id_)
        self.marks.append(mark)
        self.n_words.append(len(found))

    def _search(self, parts: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
        gap = np.array([GAP], np.int32)
        symbols = np.concatenate([x for s, _, _ in parts for x in (s, gap)])
        places = np.concatenate([x for _, p, _ in parts for x in (p, gap)])
        owner = np.repeat([o for _, _, o in parts], [len(s) + 1 for s, _, _ in parts])
        return search_shard(symbols, places, owner, self.windows)

    def rows(self, names: list[str | None]) -> Iterator[tuple[object, int, int, list[dict[str, int]], list[str]]]:
        """A row for each document. A document beyond the size of a shard is searched
        in parts that overlap by a window less one word."""
        overlap, found = self.windows.windows.shape[1] - 1, []
        if self.size <= 2 * self.limit:
            found.append(self._search(self.parts))
        else:
            for symbols, places, owner in self.parts:
                for at in range(0, max(1, len(symbols)), self.limit):
                    cut = slice(at, at + self.limit + overlap)
                    found.append(self._search([(symbols[cut], places[cut], owner)]))
        hits, items = (np.unique(np.concatenate(x), axis=0) for x in zip(*found, strict=True))
        hit_ends = np.searchsorted(hits[:, 0], np.arange(len(self.ids) + 1))
        item_ends = np.searchsorted(items[:, 0], np.arange(len(self.ids) + 1))
        for i, id_ in enumerate(self.ids):
            of = {names[j] for j in items[item_ends[i] : item_ends[i + 1], 1]} - {None}
            yield id_, self.marks[i], self.n_words[i], _spans(hits[hit_ends[i] : hit_ends[i + 1], 1]), sorted(of)


def _search_documents(windows, names: list[str | None], id_type: pa.DataType, shard_words: int):
    """``windows``: a broadcast ``Windows``."""
    kind = pa.schema(
        [("id", id_type), ("mark", pa.int64()), ("n_words", pa.int64())]
        + [("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
    )

    def batch_of(shard: Shard) -> pa.RecordBatch:
        columns = zip(*shard.rows(names), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, kind, strict=True)], schema=kind)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(windows.value, shard_words)
        for batch in batches:
            for part in small_batches([batch], "text"):
                ids, marks = part.column("id").to_pylist(), part.column("mark").to_pylist()
                for row in zip(ids, marks, utf8(part.column("text")), strict=True):
                    shard.add(*row)
                    if shard.size >= shard_words:
                        yield batch_of(shard)
                        shard = Shard(windows.value, shard_words)
        if shard.ids:
            yield batch_of(shard)

    return search


def _joined(spans):
    """Spans of several searches as sorted spans that do not touch."""
    last = lambda done: F.element_at(done, -1)
    grow = lambda done, s: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
    )
    return F.aggregate(
        F.array_sort(spans),
        F.slice(spans, 1, 0),
        lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]), grow(done, s)).otherwise(
            F.concat(done, F.array(s))
        ),
    )


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW,
    benchmark_bytes: int = BENCHMARK_BYTES,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item.

    Returns for every row of ``docs``: ``id_col``, ``n_words``, ``spans`` (runs of
    document words that lie in a match: first word and the one after the last) and
    ``items`` (ids of the matched items, as sorted strings). An item of fewer words
    matches as a whole; one without words never does. A null text has no words.
    Items under one id count as one, and an item without an id gives spans only.
    Repeated documents stay repeated.

    The benchmark is sent to the tasks in pieces of about ``benchmark_bytes`` of
    text, one search of the documents for each piece. A shard holds about
    ``shard_words`` words of the benchmark's vocabulary.
    """
    session = docs.sparkSession
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = -(-total // benchmark_bytes) or 1
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("mark"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, mark long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = None
    for piece in range(pieces):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(pieces)) == piece).collect()
        windows = session.sparkContext.broadcast(Windows([r["text"].encode() for r in part], width))
        one = rows.mapInArrow(_search_documents(windows, [r["item"] for r in part], to_arrow_type(id_type), shard_words), schema)
        found = one if found is None else found.union(one)
    if pieces > 1:
        gathered = found.groupBy("id", "mark", "n_words").agg(
            _joined(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count("*") / pieces).cast("int").alias("copies"),
        )
        found = gathered.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def contaminated(passages: DataFrame):
    """Whether matched words make up a twentieth of a document or more."""
    hit = hit_words(passages)
    return (hit > 0) & (20 * hit >= passages["n_words"])


def hit_words(passages: DataFrame):
    """Number of a document's words that lie in a match."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that are not contaminated, unchanged. Rows that share
    an id, or have none, are judged each by its own text."""
    keyed = docs.select(row_key(docs, id_col, text_col).alias("key"), docs[text_col].alias("text"))
    passages = benchmark_passages(keyed, benchmark, "key", "text")
    return matching_rows(docs, passages.filter(contaminated(passages)), id_col, text_col, "left_anti")
