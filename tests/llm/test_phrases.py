import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hourloom.llm import phrases
from hourloom.llm.phrases import mine_phrases, phrase_counts


def plain(rows, max_words=3, min_count=10, top=2000):
    """Count every phrase of every length by itself."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", tuple(found[i : i + size])) for i in range(len(found) - size + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count}
    covered = set()
    for (lang, phrase), n in frequent.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if 100 * n >= 50 * counts[lang, phrase[i : i + size]]:
                    covered.add((lang, phrase[i : i + size]))
    scored = {}
    for (lang, phrase), a in frequent.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        if (lang, phrase) not in covered:
            scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank + 1, p.decode(), -a, left, right, words[lang], -s)
        for lang, found in scored.items()
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top])
    }


def corpus(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string").withColumn("n", F.lit("own"))


def sample():
    rng = random.Random(2)
    words = ["the", "New", "york", "É", "é", "a-b", "x", "\x1c", " ", "of", "中"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", "\n", ";", "\r\n"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(700)]
    return [*rows, ("en", None), ("en", ""), (None, "...\n"), ("en", "very long " * 3000), rows[0], rows[0]]


def test_matches_counting_each_length(spark, monkeypatch):
    rows = sample()
    got = {tuple(r) for r in mine_phrases(corpus(spark, rows)).collect()}
    assert got == plain(rows) and len(got) > 100
    # Words beyond those with short numbers are hashed.
    monkeypatch.setattr(phrases, "NUMBERED_WORDS", 3)
    assert {tuple(r) for r in mine_phrases(corpus(spark, rows), max_words=4, top=20).collect()} == plain(rows, 4, top=20)
    assert mine_phrases(corpus(spark, rows).limit(0)).count() == 0


def test_phrase_counts_include_single_words_and_totals(spark):
    counts = {(r["lang"], tuple(r["words"])): r["n"] for r in phrase_counts(corpus(spark, [("en", "a b. " * 12)]), min_count=12).collect()}
    assert counts == {("en", ()): 24, ("en", ("a",)): 12, ("en", ("b",)): 12, ("en", ("a", "b")): 12}


def test_windows_are_counted_alike_however_they_are_packed():
    texts = [np.array([5, 6, 7, 5, 6, 0]), np.array([5, 6, 0])]
    for shift in (0, 1 << 40):
        rows = [r for b in phrases._window_rows("en", [np.where(t, t + shift, 0) for t in texts], 3) for r in b.to_pylist()]
        found = {tuple(w and w - shift for w in (r["w1"], r["w2"], r["w3"])): r["n"] for r in rows}
        assert found == {(5, 6, 7): 1, (6, 7, 5): 1, (7, 5, 6): 1, (5, 6, 0): 2, (6, 0, 0): 2}
