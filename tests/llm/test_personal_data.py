import random
import re
import struct
import time

import numpy as np

from hourloom.llm import personal_data
from hourloom.llm.boosting import BoostedTrees
from hourloom.llm.personal_data import find_personal_data, luhn, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits or "0"),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


def test_strict_spans_match_plain_patterns():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choices("a@.b-+1205 ()@é", k=rng.randrange(45)))
        assert strict_spans(text) == plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_long_runs_take_no_time():
    for char in "1a@+.-":
        strict_spans(char * 300_000)


def test_trees_learn_a_rule():
    x = np.random.default_rng(1).random((3000, 5))
    y = ((x[:, 1] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    model = BoostedTrees().fit(x[:2000], y[:2000])
    assert np.mean((model.probabilities(x[2000:]) > 0.5) == y[2000:]) > 0.95
    assert BoostedTrees().fit(x[:0], y[:0]).probabilities(x[:2]).max() < 0.01


def test_adds_what_looks_like_confirmed_spans(spark, docs):
    rng = random.Random(5)
    phone = lambda plus: f"{plus}1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"  # made-up numbers
    rows = [(i, f"call é {phone('+')} or mail a{i}@b.example in room {rng.randint(1, 99)}") for i in range(400)]
    rows += [(i, f"call é {phone('')} now") for i in range(1000, 1010)] + [(i, f"part {rng.randint(10**11, 10**12)} sold") for i in range(2000, 2200)]
    rows += [(3000, None), (3001, ""), (None, "x@y.zz"), (None, "x@y.zz")]
    found = find_personal_data(docs(rows)).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        base = [tuple(s) for s in r["base"]]
        assert base == plain(texts[r["doc_id"]] or "") and set(base) <= {tuple(s) for s in r["spans"]}
        more = len(r["spans"]) - len(base)
        assert more == (1 if 1000 <= (r["doc_id"] or 0) < 1010 else 0)
    assert find_personal_data(docs(rows[:0])).count() == 0


def test_additions_are_found_and_right(spark, docs):
    # All addresses and numbers are made up for this test.
    rng = random.Random(8)
    phone = lambda plus: f"{plus}1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows, hidden = [], set()
    for i in range(3000):
        kind = rng.randrange(12)
        value = [f"order {rng.randint(10**8, 10**11)}", f"on {rng.randint(1, 28)}.{rng.randint(1, 12)}.20{rng.randint(10, 26)} 1{rng.randint(0, 9)}:30", phone("")][min(kind, 2)]
        if kind > 2:
            value = phone("+") if kind > 5 else f"name{i}@host{i % 50}.example"
        text = f"é {rng.choice(["call", "see", "text"])} {value} more"
        if kind == 2:
            hidden.add(("phone", i, text.index(value), text.index(value) + len(value)))
        rows.append((i, text))
    # One document with very many candidates takes part like any other.
    rows.append((5000, " ".join(f"order {rng.randint(10**8, 10**11)}" for _ in range(1000))))
    found = find_personal_data(docs(rows)).collect()
    added = {(s["kind"], r["doc_id"], s["start"], s["end"]) for r in found for s in r["spans"] if s not in r["base"]}
    assert len(added & hidden) >= 0.95 * len(hidden) and len(added & hidden) >= 0.95 * len(added)


def test_many_candidates_in_one_text(spark, docs):
    text = " ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(100_000))
    started = time.monotonic()
    row = find_personal_data(docs([(1, text)])).first()
    assert time.monotonic() - started < 60
    assert len(row["base"]) == len(row["spans"]) == 100_000


def test_every_candidate_is_learnt_from(spark, monkeypatch):
    # Made-up descriptions of 24,000 candidates; the last one's label must count, too.
    one = lambda kind, confirmed: struct.pack(personal_data._ROW, kind, *[0.0] * (personal_data._FEATURES - 1), confirmed)
    seen = []
    monkeypatch.setattr(BoostedTrees, "fit_sums", lambda self, share, cuts, sums: seen.append((share, sums((np.zeros(7, int), np.full(7, np.inf), np.zeros(8)), 0))))
    rows = [(False, one(1, 0), 23_999), (False, one(2, 1), 1), (True, one(1, 1), 30)]
    _, bars = personal_data.learn(spark.createDataFrame(rows, "held boolean, one binary, times long"))
    share, sums = seen[0]
    assert share == 1 / 24_000 and sums[1, 0, 0].sum() == 24_000 * 2**18
    assert list(np.isfinite(bars)) == [False, True, False, False]
