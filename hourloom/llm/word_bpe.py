"""Encode whole texts with a BPE vocabulary that marks word ends, and decode them.

Words repeat, so each is encoded once per task and then looked up. A run of text
without a space can be as long as a whole document; such a run is not given to the
merge loop in one go. It is cut into leaves, which are encoded in parallel, and
neighbours are joined up a tree: the tokens around each join are encoded again, in a
window that grows until its outermost tokens are those that stood there before.
Which tokens may stand side by side depends on these two alone, so the result is
exactly that of encoding the run at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from hourloom.llm.frames import small_batches, without

VOCABULARY_FILE = "word_bpe_49k.json"
LEAF_CHARS = 1 << 15
KNOWN_CHARS = 2_000_000
#: Whether the tokenizer library spreads a batch over threads: worth it for leaves, not for short words.
THREADS = "TOKENIZERS_PARALLELISM"
#: Three letters before a cut and one behind it: letters that no neighbour changes, far
#: enough from an apostrophe to be inside one word.
INSIDE_WORD = re.compile("[A-Za-z一-鿿]{3}(?=[A-Za-z一-鿿])")


class WordTokenizer:
    """Encodes and decodes with the settings of a vocabulary file, but for truncation,
    padding and special tokens around a text. Special tokens inside a text count."""

    def __init__(self, vocabulary: bytes, leaf_chars: int = LEAF_CHARS) -> None:
        self._vocabulary = vocabulary
        self._leaf = leaf_chars
        self._known: dict[str, bytes] = {}
        self._chars = 0

    # What only encoding, decoding or long runs need is made when it is first used.

    def _settings(self) -> dict:
        return json.loads(self._vocabulary) | {"truncation": None, "padding": None}

    @cached_property
    def _specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._settings()["added_tokens"]}

    @cached_property
    def _names(self) -> list[bytes]:
        """The tokens' names by id."""
        names = {i: name for name, i in (self._settings()["model"]["vocab"] | self._specials).items()}
        return [names.get(i, "").encode() for i in range(max(names) + 1)]

    @cached_property
    def _pieces(self) -> list[str]:
        suffix = self._settings()["model"]["end_of_word_suffix"] or ""
        return [name.decode().removesuffix(suffix) for name in self._names]

    @cached_property
    def _whole(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._settings()))

    def _merges_only(self, **model) -> Tokenizer:
        settings = self._settings()
        bare = {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        return Tokenizer.from_str(json.dumps(settings | bare | {"model": settings["model"] | model}))

    @cached_property
    def _ends(self) -> Tokenizer:
        """For the last part of a word."""
        return self._merges_only()

    @cached_property
    def _inner(self) -> Tokenizer:
        """For all other parts of a word."""
        return self._merges_only(end_of_word_suffix=None)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if self._chars > KNOWN_CHARS:
            self._known, self._chars = {}, 0
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        self._chars += sum(map(len, new))
        short = [word for word in new if len(word) <= self._leaf]
        os.environ[THREADS] = "false"
        for word, found in zip(short, self._whole.encode_batch_fast(short, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        for word in new:
            if len(word) > self._leaf:
                known[word] = np.array(self._encode_run(word), "<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names, separated by spaces, as this kind of vocabulary is decoded."""
        return b" ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_run(self, run: str) -> list[int]:
        """The ids of a long text without spaces."""
        ids: list[int] = []
        specials = "|".join(map(re.escape, self._specials))
        for part in re.split(f"({specials})", run) if specials else [run]:
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for word in self._words(part):
                    ids += self._encode_word(word)
        return ids

    def _words(self, text: str) -> list[str]:
        """The words that the vocabulary's rules split ``text`` into, found leaf by leaf.
        Every cut lies inside a word, whose halves are put together again."""
        words: list[str] = []
        start, inside = 0, False
        while start < len(text):
            cut = INSIDE_WORD.search(text, start + self._leaf)
            end = cut.end() if cut else len(text)
            found = [w for w, _ in self._whole.pre_tokenizer.pre_tokenize_str(self._whole.normalizer.normalize_str(text[start:end]))]
            if inside:
                words[-1] += found.pop(0)
            words += found
            start, inside = end, True
        return words

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= self._leaf:
            return self._ends.encode(word).ids
        os.environ[THREADS] = "true"
        leaves = [word[i : i + self._leaf] for i in range(0, len(word), self._leaf)]
        parts = [x.ids for x in self._inner.encode_batch_fast(leaves[:-1])] + [self._ends.encode(leaves[-1]).ids]
        while len(parts) > 1:
            last = len(parts) - 2
            joined = [self._join(parts[i], parts[i + 1], self._ends if i == last else self._inner) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int], tokenizer: Tokenizer) -> list[int]:
        """The tokens of two neighbours as one text. ``tokenizer`` fits the end of ``right``."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            ends = tokenizer if len(b) == len(right) else self._inner
            window = ends.encode("".join(self._pieces[i] for i in a + b)).ids
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2


@lru_cache(maxsize=2)
def word_tokenizer(vocabulary: bytes) -> WordTokenizer:
    """The tokenizer of a vocabulary file's content, kept by each Python worker."""
    return WordTokenizer(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the one of the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def _with_column(df: DataFrame, source: str, field: StructField, vocabulary: bytes, convert) -> DataFrame:
    """``df`` with a column that ``convert`` makes from the values of ``source``."""
    df = without(df, field.name)
    if source not in df.columns:
        raise ValueError(f"{source} is the column to read, so {field.name} cannot replace it")
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([*df.schema.fields, field])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, kind = word_tokenizer(shared.value), to_arrow_schema(schema)
        for batch in small_batches(batches, source, 2 << 20):
            made = pa.array(convert(tokenizer, batch.column(source).to_pylist()), kind.field(len(kind) - 1).type)
            yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(batch.columns, kind, strict=False)), made], schema=kind)

    return df.mapInArrow(rows, schema)


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col``: the token ids of each whole text as little-endian
    unsigned 32-bit integers. Null and empty texts have no ids (empty, not null). All
    rows and other columns stay as they are; a column named like ``ids_col`` is replaced."""
    convert = lambda tokenizer, texts: tokenizer.encode([text or "" for text in texts])
    return _with_column(docs, text_col, StructField(ids_col, BinaryType()), read_vocabulary(vocabulary_file), convert)


def decode_texts(encoded: DataFrame, vocabulary_file: str | None = None, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``: the text that the ids of ``ids_col`` stand for, in the
    vocabulary's own spelling. Null ids count as none and give an empty text."""
    convert = lambda tokenizer, ids: [tokenizer.decode(x or b"").decode() for x in ids]
    return _with_column(encoded, ids_col, StructField(text_col, StringType()), read_vocabulary(vocabulary_file), convert)

