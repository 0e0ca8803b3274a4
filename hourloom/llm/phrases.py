"""Find phrases: neighbouring words that stand together more often than by chance.

One pass counts only the longest windows: each word with the words that follow it, as
leading columns, padded where a piece of text ends. As every word begins exactly one
window, the counts of all shorter phrases are sums over windows that begin alike, and
Spark's ROLLUP adds them up; no phrase length is counted from the texts on its own.

Windows hold numbers instead of words, which keeps their shuffle small: common words
have short ones, and any other word has a hash that no second word of the corpus shares.
Words too rare for any phrase have one number together once it is known which they are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.llm.frames import small_batches, utf8

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
SCALE = 1_000_000
COVERED_PERCENT = 50
#: The most common words, which are sent to all tasks. Only the size of the shuffle depends on it.
NUMBERED_WORDS = 1 << 19
BLOCK_WORDS = 1 << 22
BLOCK_BYTES = 4 << 20
#: Where a piece ends, and the white space between words.
PIECE_END = b"."
SEPARATORS = bytes.maketrans(b",;:!?\n\v\f\r\t", PIECE_END * 9 + b" ")
PADDING, RARE = 0, 1


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case and the ends of its pieces, in blocks of about
    ``BLOCK_BYTES`` that end with a piece."""
    text, start = text.lower().translate(SEPARATORS), 0
    while start <= len(text):
        end = text.find(PIECE_END, start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield (text[start:end].replace(PIECE_END, b" . ") + b" .").split()
        start = end + 1


def _hash(word: bytes, seed: int) -> int:
    """A number of 63 bits, above those of the common words."""
    return xxhash.xxh64_intdigest(word, seed) >> 2 | 1 << 62


class _Numbers(dict):
    """The number of every word. Those that are not stored are hashed, or all ``RARE`` if
    there is no seed."""

    def __init__(self, common: bytes, seed: int | None) -> None:
        super().__init__(zip(common.split(b" "), count(RARE + 1), strict=False) if common else ())
        self[PIECE_END] = PADDING
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        return RARE if self.seed is None else _hash(word, self.seed)


@lru_cache(maxsize=1)
def _numbers(common: bytes, seed: int | None) -> _Numbers:
    return _Numbers(common, seed)


def _count_words(seed: int):
    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            del found[PIECE_END]
            names, sizes = list(found), np.fromiter(found.values(), np.int64)
            hashes = np.fromiter((_hash(w, seed) for w in names), np.int64, len(names))
            for at in range(0, len(names), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(names[part], pa.binary()).cast(pa.string()), pa.array(hashes[part]), pa.array(sizes[part])], ["word", "number", "n"])
            found.clear()

        for batch in small_batches(batches, "text", BLOCK_BYTES):
            for text in utf8(batch.column("text")):
                for block in _words(text):
                    found.update(block)
            if len(found) > BLOCK_WORDS // 8:
                yield from rows()
        yield from rows()

    return words


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """``(word, number, n)`` for every word of the corpus, and the seed with which no two
    words share a number."""
    for seed in count():
        words = texts.mapInArrow(_count_words(seed), "word string, number long, n long")
        words = words.groupBy("word", "number").agg(F.sum("n").alias("n")).checkpoint()
        if words.groupBy("number").count().filter("count > 1").isEmpty():
            return words, seed


def _window_rows(lang: str, texts: list[np.ndarray], max_words: int) -> Iterator[pa.RecordBatch]:
    """Every distinct window with its count, windows that begin alike together."""
    codes = np.concatenate(texts)
    at = np.flatnonzero(codes != PADDING)
    columns = [codes[at]]
    for _ in range(1, max_words):
        at = at + (codes[at] != PADDING)
        columns.append(codes[at])
    bits = int(codes.max(initial=0)).bit_length()
    if bits * max_words < 64:
        key = columns[0]
        for column in columns[1:]:
            key = key << bits | column
        key, sizes = np.unique(key, return_counts=True)
        columns = [key >> bits * i & (1 << bits) - 1 for i in reversed(range(max_words))]
    else:
        rows, sizes = np.unique(np.stack(columns, 1), axis=0, return_counts=True)
        columns = list(rows.T)
    names = ["lang", *(f"w{i + 1}" for i in range(max_words)), "n"]
    for start in range(0, len(sizes), 1 << 16):
        made = [pa.array(c[start : start + (1 << 16)]) for c in (*columns, sizes)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(made[0]), pa.string()), *made], names)


def _count_windows(common, seed: int | None, max_words: int):
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _numbers(common.value, seed).__getitem__
        texts: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text")), strict=True):
                for block in _words(text):
                    texts[lang].append(np.fromiter(map(number, block), np.int64, len(block)))
                    size += len(block)
            if size >= BLOCK_WORDS:
                yield from chain.from_iterable(_window_rows(*found, max_words) for found in texts.items())
                texts.clear()
                size = 0
        yield from chain.from_iterable(_window_rows(*found, max_words) for found in texts.items())

    return windows


def _marginalise(min_count: int):
    """Merge sorted windows that are alike. Where a count stays below ``min_count``, the last
    word, and likewise the last two, become ``RARE``: no phrase can hold them, and the sums
    over windows that begin alike stay as they are."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def merged(final: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            langs = rows.column("lang").combine_chunks().dictionary_encode()
            names, n = rows.column_names, rows.column("n").to_numpy()
            keys = [langs.indices.to_numpy() if name == "lang" else rows.column(name).to_numpy().copy() for name in names[:-1]]
            begins = lambda columns: np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))
            near = begins(keys[:-1])
            if not final:
                held.extend(rows.slice(near[-1]).to_batches())
                keys, n, near = [k[: near[-1]] for k in keys], n[: near[-1]], near[:-1]
            if not len(n):
                return
            for starts, behind in ((begins(keys), 1), (near, 2)):
                rare = np.repeat(np.add.reduceat(n, starts) < min_count, np.diff(np.append(starts, len(n))))
                for key in keys[max(2, len(keys) - behind) :]:
                    key[rare] = RARE
            starts = begins(keys)
            made = [langs.dictionary.take(pa.array(k[starts])) if name == "lang" else pa.array(k[starts]) for name, k in zip(names, keys, strict=False)]
            yield pa.RecordBatch.from_arrays([*made, pa.array(np.add.reduceat(n, starts))], names)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= 1 << 18:
                yield from merged(False)
        if held:
            yield from merged(True)

    return windows


def phrase_counts(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``(lang, words, n)``: how often each phrase of up to ``max_words`` words occurs in its
    language, if ``min_count`` times or more. The row without words (an empty array) holds
    the number of all words of the language.

    Windows are counted in blocks before they are shuffled, and dealt out by all words but
    the last, so that the task that meets a window also knows how often it begins like that.
    """
    rows = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    vocabulary, seed = _vocabulary(rows.select("text"))
    frequent = vocabulary.filter(F.col("n") >= min_count)
    common = frequent.orderBy(F.desc("n"), "word").limit(NUMBERED_WORDS).select("word").toPandas()["word"]
    shared = docs.sparkSession.sparkContext.broadcast(" ".join(common).encode())
    if len(common) < NUMBERED_WORDS:
        seed = None

    columns = [f"w{i + 1}" for i in range(max_words)]
    windows = rows.mapInArrow(_count_windows(shared, seed, max_words), f"lang string, {', '.join(f'{w} long' for w in columns)}, n long")
    order = [columns[0], "lang", *columns[1:]]
    # The first sort key is one number of the first two words, which decides most comparisons by itself.
    near = F.shiftleft(columns[0], 32).bitwiseOR(F.col(columns[min(1, max_words - 1)]).bitwiseAND((1 << 32) - 1))
    dealt = windows.select(*order, "n").repartition(*order[:-1]).sortWithinPartitions(near, *order)
    counted = dealt.mapInArrow(_marginalise(min_count), dealt.schema)
    sums = counted.rollup("lang", *columns).agg(F.sum("n").alias("n")).filter("lang IS NOT NULL")
    numbers = F.filter(F.array(*columns), lambda w: w.isNotNull())
    phrases = sums.select("lang", numbers.alias("numbers"), "n").filter(
        (F.size("numbers") == 0) | ((F.col("n") >= min_count) & ~F.exists("numbers", lambda w: w.isin(PADDING, RARE)))
    ).checkpoint()

    ranks = docs.sparkSession.createDataFrame(list(zip(common, count(RARE + 1), strict=False)), "word string, rank long")
    spelled = frequent.join(ranks, "word", "left").select("word", F.coalesce("rank", "number").alias("number"))
    parts = phrases.select("lang", "numbers", "n", F.posexplode_outer("numbers").alias("at", "number")).join(spelled, "number", "left")
    found = parts.groupBy("lang", "numbers", "n").agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "word")))).alias("found"))
    return found.select("lang", F.transform("found", lambda x: x["word"]).alias("words"), "n")


def mine_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are read whole, with A-Z as a-z. Pieces end at ``.,;:!?`` and line breaks; words
    are what spaces and tabs separate. A phrase has two words or more and occurs ``a`` times,
    ``min_count`` at least. Cut in two, its parts occur ``l`` and ``r`` times, and the score is
    ``floor(1000000 * a * a / (l * r))``; the cut with the lowest score counts, the first of
    equal ones. A phrase is left out if a longer one holds it and occurs at least
    ``covered_percent`` percent as often. ``n`` is the number of words of the language.
    Ranks go by score, then ``a``, then the phrase's bytes. Null texts are empty, and rows
    without a language form the language ``und``; repeated rows count each time. An empty
    table gives no rows. Other columns are not looked at.
    """
    known = phrase_counts(docs, max_words, min_count, text_col, lang_col).checkpoint()
    candidates = known.filter(F.size("words") >= 2).withColumnRenamed("n", "a")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(known.select("lang", F.col("words").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = {c: f"CAST({c} AS DECIMAL(16,0))" for c in "alr"}
    score = F.expr(f"({wide['a']} * {wide['a']} * {SCALE}) DIV ({wide['l']} * {wide['r']})")
    best = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.filter(F.size("words") > 2).select("lang", "words", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "longer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    holders = inner.groupBy("lang", F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("longer").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= covered_percent * F.col("a")
    left = best.join(holders, ["lang", "words"], "left").filter(~covered)

    ranked = left.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = known.filter(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("int").alias("rank"), "phrase", "a", "l", "r", "n", "score")
