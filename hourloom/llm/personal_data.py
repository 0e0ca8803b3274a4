"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Strict rules give the base spans. Looser generators propose further spans that may
overlap: numbers without a plus sign, cards of 13 digits or more with any signs between
them, addresses written with "at" and "dot". Boosted trees judge those by format and
context. They learn from the corpus itself which candidates the strict rules confirm,
without seeing the very signs that the rules test; a threshold for each kind, set on
candidates held back, decides which are added.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hourloom.llm.boosting import LEVELS, BoostedTrees, Tree, quantile_cuts
from hourloom.llm.frames import small_batches

KINDS = ("email", "ip", "card", "phone")
# An addition must look about as personal as what the strict rules find, and be more likely confirmed than not.
ALIKE, LIKELY, HELD_BACK = 0.8, 0.5, 10
# Different candidates to a task while the trees learn; each tree takes three short jobs.
TASK_ROWS = 20_000

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that begins inside a run of digits would have begun at its first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64}){1,8}")
_LOOSE_NUMBER = re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,30}(?![0-9])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Begin at each @ and look back over its name, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > done and text[first - 1] in _NAME:
            first -= 1
        if match := _EMAIL.match(text, first):
            yield "email", match.start(), match.end()
            done = match.end()
        at = text.find("@", max(done, at + 1))


_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def strict_spans(text: str) -> list[Span]:
    """Base spans by kind and start: leftmost matches of each kind that do not overlap.
    IP parts are at most 255, cards have 16 to 19 digits and a right check digit, and
    phones 8 to 15 digits after a plus sign."""
    found = list(_emails(text))
    if not any(map(text.__contains__, "0123456789")):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((kind, *match.span()))
    return found


def _possible(kind: str, value: str) -> bool:
    """Whether a number can be of its kind at all, however it is written."""
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)
        return 13 <= len(digits) <= 19 and luhn(digits)
    parts = re.findall("[0-9]+", value)
    return kind == "phone" or (len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts))


def loose_spans(text: str) -> list[Span]:
    """Whatever may be personal data; a number is proposed as each kind that it can be."""
    found = [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)] if "@" in text or "(at)" in text or "[at]" in text else []
    return found + [(kind, *m.span()) for m in _LOOSE_NUMBER.finditer(text) for kind in KINDS[1:] if _possible(kind, m[0])]


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without a plus sign, a check digit or the size of IP parts."""
    kind, start, end = span
    value, before, after = text[start:end].lstrip("+"), text[max(0, start - 24) : start], text[end : end + 12]
    digits = sum(c.isdigit() for c in value)
    groups = re.findall("[0-9]+", value)
    word = (re.findall(r"\w+", before) or [""])[-1].lower()
    return [
        float(KINDS.index(kind)), len(value), digits, digits / len(value), len(groups),
        max(map(len, groups), default=0), min(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        value.count("."), value.count("-"), value.count(" "), value.count("("), float("@" in value),
        float(before[-1:].isspace() or not before), float(after[:1].isspace() or not after), float(before.rstrip()[-1:] in "=:\"'"),
        len(word), float(word[:4] in ("tel", "phon", "call", "fax", "mobi")), float(word[:4] in ("card", "visa", "acco")), float(word[:4] in ("ip", "host", "serv")),
    ]


_FEATURES = 20
_ROW = f"<{_FEATURES + 1}f"
_ROW_BYTES = struct.calcsize(_ROW)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _propose(id_type: pa.DataType):
    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            base, loose, described = [], [], []
            for text in batch.column("text").to_pylist():
                strict = strict_spans(text or "")
                proposed = loose_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in strict])
                loose.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in proposed])
                confirmed = _overlaps(strict)
                described.append(b"".join(struct.pack(_ROW, *describe(text, s), confirmed(s)) for s in proposed))
            columns = [batch.column("id").cast(id_type), pa.array(base, _SPANS), pa.array(loose, _SPANS), pa.array(described, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "base", "loose", "described"])

    return propose


def _overlaps(strict: list[Span]):
    """Tells whether a span overlaps a strict one of its kind."""
    starts = {k: [a for kind, a, _ in strict if kind == k] for k in KINDS}
    ends = {k: [b for kind, _, b in strict if kind == k] for k in KINDS}
    # Spans of one kind are in order and apart, so those that end by ``start`` are the first ones.
    return lambda span: bisect_right(ends[span[0]], span[1]) < bisect_left(starts[span[0]], span[2])


def _table(described: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(described), "<f4").reshape(-1, _FEATURES + 1).astype(float)
    return rows[:, :-1], rows[:, -1]


def _added(candidates: DataFrame, work: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | int:
    """The sum of ``work(features, confirmed, times)`` over all ``candidates``; one small array for each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (work(*_table(b.column("one").to_pylist()), b.column("times").to_numpy()) for b in batches if b.num_rows)
        total = sum(parts)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    return sum(np.frombuffer(r["total"]) for r in candidates.select("one", "times").mapInArrow(run, "total binary").collect())


def _value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature has each value; the last one is whether a candidate is confirmed."""
    for batch in batches:
        x, y = _table(batch.column("one").to_pylist())
        for i, column in enumerate([*x.T, y]):
            values, at = np.unique(column, return_inverse=True)
            times = np.bincount(at, batch.column("times").to_numpy(), len(values)).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i)), pa.array(values), pa.array(times)], ["feature", "value", "times"])


def learn(candidates: DataFrame) -> tuple[BoostedTrees, np.ndarray]:
    """Trees, and for each kind the score that an addition needs, from all ``candidates``:
    their description ``one``, how many ``times`` it occurs, and whether it is ``held`` back.

    The strict rules confirm only some of what is personal, so a score says how likely a
    candidate is confirmed. Divided by the mean score of confirmed candidates held back, it
    says how likely it is personal. A kind with fewer than ``HELD_BACK`` of them gets no
    additions (infinity).

    The candidates stay in their tasks. Only sums reach the driver, and the counts of each
    feature's values, which are few: lengths and shares within spans of limited length.
    """
    training, held = candidates.filter("NOT held"), candidates.filter("held")
    model, bars = BoostedTrees(), np.full(len(KINDS), np.inf)
    valued = training.select("one", "times").mapInArrow(_value_counts, "feature long, value double, times long")
    counts = valued.groupBy("feature", "value").agg(F.sum("times")).collect()
    if not counts:
        return model.fit(np.zeros((0, _FEATURES)), np.zeros(0)), bars
    feature, value, times = np.array(counts, float).T
    cuts = np.array([quantile_cuts(value[feature == i], times[feature == i]) for i in range(_FEATURES)])
    share = np.average(value[feature == _FEATURES], weights=times[feature == _FEATURES])

    def sums(tree: Tree, level: int) -> np.ndarray:
        return _added(training, lambda x, y, n: model.sums(x, y, n, cuts, tree, level).ravel()).reshape(2, 2**level, _FEATURES, LEVELS + 1)

    model.fit_sums(share, cuts, sums)

    def confirmed(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        scores = np.rint(model.probabilities(x) * 2**20)
        return np.concatenate([np.bincount(x[:, 0].astype(int), v * n * y, len(KINDS)) for v in (scores, np.ones(len(y)))])

    scores, n = (np.zeros(2 * len(KINDS)) + _added(held, confirmed)).reshape(2, -1)
    enough = n >= HELD_BACK
    bars[enough] = np.maximum(LIKELY, ALIKE * scores[enough] / 2**20 / n[enough])
    return model, bars


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same characters in spans that do not overlap, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _select(model: BoostedTrees, bars: np.ndarray):
    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            described = batch.column("described").to_pylist()
            x, _ = _table(described)
            scores, at = model.probabilities(x), 0
            for base, loose in zip(batch.column("base").to_pylist(), batch.column("loose").to_pylist(), strict=True):
                kept = list(base)
                own = scores[at : at + len(loose)]
                at += len(loose)
                taken = _apart([(s["start"], s["end"]) for s in base])
                for i in np.argsort(-own, kind="stable"):
                    span = loose[i]
                    before = bisect_left(taken, (span["end"],)) - 1
                    if own[i] >= bars[KINDS.index(span["kind"])] and (before < 0 or taken[before][1] <= span["start"]):
                        kept.append(span)
                        insort(taken, (span["start"], span["end"]))
                spans.append(sorted(kept, key=lambda s: (KINDS.index(s["kind"]), s["start"])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("base"), pa.array(spans, _SPANS)], ["id", "base", "spans"])

    return select


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, base, spans)`` for every row of ``docs``: what the strict rules find,
    and that with the additions of the trees. Spans have a kind, a start and an end,
    counted in characters and the end exclusive, and are sorted by kind and start. An
    addition never overlaps another span.

    The trees learn from the candidates of all documents. A null text counts as empty and has no spans; repeated rows
    stay repeated.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType
    spans = "array<struct<kind:string,start:long,end:long>>"
    kind = f"id {id_type.simpleString()}, base {spans}"
    proposed = rows.mapInArrow(_propose(to_arrow_type(id_type)), f"{kind}, loose {spans}, described binary").checkpoint()
    places = F.sequence(F.lit(0), F.octet_length("described") - 1, F.lit(_ROW_BYTES))
    each = proposed.filter("octet_length(described) > 0").select("id", "described", F.explode(places).alias("place"))
    held = F.pmod(F.xxhash64("id", "place"), F.lit(4)) == 0
    each = each.select(held.alias("held"), F.substring("described", F.col("place") + 1, F.lit(_ROW_BYTES)).alias("one"))
    candidates = each.groupBy("held", "one").agg(F.count("*").alias("times")).checkpoint()
    model, bars = learn(candidates.coalesce(1 + candidates.count() // TASK_ROWS))
    return proposed.mapInArrow(_select(model, bars), f"{kind}, spans {spans}").withColumnRenamed("id", id_col)
