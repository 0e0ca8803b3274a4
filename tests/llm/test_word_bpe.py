import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourloom.llm.word_bpe import WordTokenizer, decode_texts, encode_texts, read_vocabulary

PARTS = [
    "the", "ing", "'s", "'re", "'", "É", "é", "中文字", "ß", "İ", "Σ", "<|endoftext|>", "<|startoftext|", "1", "23", "!!", "...",
    " ", "\n", "\t", "a", "b", "th", "an", "́", "한", "ᄒ", "😀", "\x00", " ", "ﬁ", "aaaa", "abab", "XYZ", "​", "\x1c", "\x85",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary().decode())


def ids(library, text):
    return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("leaf_chars", [5, 7, 1 << 15])
def test_ids_and_texts_are_those_of_the_library(library, leaf_chars):
    rng, tokenizer = random.Random(leaf_chars), WordTokenizer(read_vocabulary(), leaf_chars)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(4000)]
    for text, found in zip(texts, tokenizer.encode(texts), strict=True):
        assert found == ids(library, text), text
        assert tokenizer.decode(found).decode() == library.decode(library.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)


def test_joined_halves_equal_the_whole_run(library):
    rng, tokenizer = random.Random(1), WordTokenizer(read_vocabulary(), 11)
    for letters in ("a", "ab", "acgt", "thein", "!?"):
        runs = ["".join(rng.choices(letters, k=rng.randrange(700))) for _ in range(150)]
        assert tokenizer.encode(runs) == [ids(library, run) for run in runs]
    long = "acgt" * 50_000
    assert WordTokenizer(read_vocabulary()).encode([long]) == [ids(library, long)]


def test_tables_keep_rows_and_other_columns(spark, docs, library):
    rows = [(1, "Hello  World"), (2, None), (3, ""), (3, "Hello  World"), (None, "x" * 70_000)]
    table = docs(rows).withColumns({"ids": F.lit("old"), "Decoded": F.lit(1)})
    got = decode_texts(encode_texts(table))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    assert sorted((str(r["doc_id"]), r["text"], bytes(r["ids"])) for r in got.filter("text IS NOT NULL").collect()) == sorted(
        (str(i), t, ids(library, t)) for i, t in rows if t is not None
    )
    assert got.filter("text IS NULL").select("ids", "decoded").first() == (b"", "")
    assert decode_texts(encode_texts(table.limit(0))).count() == 0
    with pytest.raises(ValueError):
        encode_texts(table, ids_col="text")
