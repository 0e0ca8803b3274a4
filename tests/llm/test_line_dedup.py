import random
import re

from pyspark.sql import functions as F

from hourloom.llm import line_dedup
from hourloom.llm.line_dedup import drop_common_lines


def plain(rows, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(h := holders.get(key(x), ())) < min_docs or i == max(h)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_counting(spark, docs):
    rng = random.Random(1)
    shared = [("é" if i % 2 else "e") * n + f" Line {i}" for i in range(12) for n in (10, 32, 33, 60)]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper().replace("É", "é")]) + rng.choice(["", "\r"]) for x in rng.choices(shared, k=rng.randrange(12)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, "\n".join(shared)), rows[3], rows[3], (3, shared[6])]
    frame = docs(rows).withColumn("n_lines", F.lit("old")).withColumn("drop_keys", F.lit(1)).withColumn("key", F.lit(2))
    got = drop_common_lines(frame)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "drop_keys", "key", "n_lines", "n_dropped"]
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=str) == plain(rows)
    assert sum(r[3] for r in plain(rows)) > 50
    assert drop_common_lines(frame.limit(0)).count() == 0


def test_lines_beyond_the_most_common_ones_are_dropped_too(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_LINES", 1)
    common = [letter * 50 for letter in "abc"]
    table = docs([(i, "\n".join([*common[: 2 + (i > 1)], f"own {i}"])) for i in range(8)])
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_common_lines(table).collect()}
    assert kept == {i: f"own {i}" for i in range(7)} | {7: "\n".join([*common, "own 7"])}
