import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hourloom.llm.components import connected
from hourloom.llm.simhash import fingerprint, keep_one, near_duplicates, near_fingerprints


def plain_fingerprint(text, width=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values, near):
    """Component of each position by plain search over all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def near(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


def test_fingerprint_matches_definition():
    for text in ["", "  \n", "One", "a b c", "A b c d", "Été ÉTÉ\tx y\x0bz z z z z", "w\x00 x y z a b", "go " * 70000]:
        assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_components_match_plain_search(spark, docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 40, 200]))
        for _ in range(rng.choice([1, 1, 4, 9])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "same line", "same line"]
    rng.shuffle(texts)
    marks = [plain_fingerprint(t) for t in texts]
    got = {r[0]: (r[1] % 2**64, r[2]) for r in near_duplicates(docs(list(enumerate(texts)))).collect()}
    assert got == {i: (marks[i], c) for i, c in enumerate(groups(marks, near))}


def test_links_survive_crowded_keys(spark):
    rng = np.random.default_rng(3)
    signed = lambda value: value - (value >> 63 << 64)
    marks = [int(rng.integers(0, 2**63))]
    for _ in range(150):
        value = marks[rng.integers(len(marks))] % 2**64
        # Every second one also differs in the highest bit, which makes numbers negative.
        for bit in {*rng.choice(63, rng.integers(1, 6), replace=False).tolist(), *([63] if rng.random() < 0.5 else [])}:
            value ^= 1 << bit
        marks.append(signed(value))
    marks = sorted(set(marks))
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    expected = {marks[i]: marks[c] for i, c in enumerate(groups(marks, near)) if c != i}
    for crowd in (2, 4096):
        got = connected(near_fingerprints(frame, crowd=crowd))
        assert {r["node"]: r["root"] for r in got.collect()} == expected


def test_keeps_one_of_each_group_and_all_columns(spark, docs):
    frame = docs([(3, "a b c d e"), (1, "A b c d e"), (2, "quite another text here now"), (None, "a b c d e")])
    frame = frame.withColumn("component_id", F.lit(7)).withColumn("id", F.lit("x"))
    kept = keep_one(frame)
    assert kept.columns == frame.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2"]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_text(docs):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue"))
    frame = docs([(5, one), (3, one), (5, other), (5, other), (None, other), (None, None), (None, None)])
    kept = [(r["doc_id"], r["text"]) for r in keep_one(frame).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, other), (None, None)], key=str)
