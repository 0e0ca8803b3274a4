import random
import re

import numpy as np
import pytest

from hourloom.llm import decontamination as D


def plain(docs, items, width=13):
    """Matches by comparing every document window with every item window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[key]
        out.append((doc, len(w), sorted(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def shown(frame):
    rows = [(r[0], r[1], [i for s in r[2] for i in range(s[0], s[1])], r[3]) for r in frame.collect()]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["Été", "x'y"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 13, 20, 40])))) for i in range(12)]
    items += [(3, items[5][1]), (None, "lonely words"), (50, None), (51, "!?"), (52, items[4][1])]
    docs = [(0, None), (1, ""), (2, "??"), (3, "lonely WORDS")]
    for i in range(4, 60):
        text = rng.choices([*words, "other", "more"], k=rng.choice([1, 30, 200]))
        for _ in range(rng.randrange(3)):
            source = rng.choice(items)[1] or ""
            at = rng.randrange(len(text))
            text[at:at] = source.upper().replace("É", "é").split()[rng.randrange(3) :]
        docs.append((i, ",\n".join(text)))
    docs += [docs[10], docs[10], (None, docs[11][1])]
    return docs, items


@pytest.mark.parametrize("piece,shard", [(1 << 22, 1 << 21), (300, 1 << 21), (1 << 22, 50)])
def test_matches_plain_search(spark, docs, case, piece, shard):
    rows, items = case
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert shown(D.benchmark_passages(docs(rows), bench, benchmark_bytes=piece, shard_words=shard)) == plain(rows, items)


def test_index_on_long_repeats():
    text = np.r_[np.tile([2, 3, 4, 1], 500), np.full(300, 5), 0]
    order = D.suffix_order(text)
    assert sorted(order) == list(range(len(text)))
    tails = [text[i : i + 2400].tolist() for i in order]
    assert tails == sorted(tails)
    index = D.FmIndex(text)
    low, high = index.search(np.array([[1, 1, 3, 4, 1, 2], [5] * 6, [9] * 6]), np.array([4, 6, 6]))
    assert (high - low).tolist() == [499, 295, 0]
    assert sorted(index.locate(np.arange(low[0], high[0]))) == [4 * i + 1 for i in range(499)]


def test_drops_contaminated_only(spark, docs):
    passage = " ".join(f"p{i}" for i in range(20))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    frame = docs([(1, "fine text"), (2, passage), (3, passage + " other" * 500), (4, None)]).withColumnRenamed("lang", "spans")
    kept = D.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
    assert D.drop_contaminated(frame, bench.limit(0)).count() == 4
    assert D.benchmark_passages(frame.limit(0), bench).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_text(spark, docs):
    item = " ".join(f"w{i}" for i in range(20))
    frame = docs([(1, item), (1, "clean words"), (None, item), (None, None), (2, ""), (2, "")])
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    kept = [(r["doc_id"], r["text"]) for r in D.drop_contaminated(frame, bench).collect()]
    assert sorted(kept, key=str) == sorted([(1, "clean words"), (None, None), (2, ""), (2, "")], key=str)
