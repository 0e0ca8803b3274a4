import random
from fractions import Fraction
from itertools import combinations

from hourloom.operators.bands import risk_bands


def plain(pairs):
    """The best of all cuts, tried one by one; rising ones first."""
    values = sorted({v for v, _ in pairs})
    best = None
    for falling in (False, True):
        for k in range(len(values)):
            for cut in combinations(range(1, len(values)), k):
                edges = [0, *cut, len(values)]
                bands = []
                for a, b in zip(edges, edges[1:], strict=False):
                    labels = [y for v, y in pairs if values[a] <= v <= values[b - 1]]
                    bands.append((values[a], values[b - 1], len(labels), sum(labels)))
                rates = [Fraction(p, n) for *_, n, p in bands]
                if all((x > y) if falling else (x < y) for x, y in zip(rates, rates[1:], strict=False)):
                    error = sum(p - Fraction(p * p, n) for *_, n, p in bands)
                    if best is None or error < best[0]:
                        best = (error, bands)
    return [(i + 1, *b, b[3] / b[2]) for i, b in enumerate(best[1])] if best else []


def test_bands_are_the_best_of_all_cuts(spark):
    rng = random.Random(8)
    columns = [f"c{i}" for i in range(12)]
    levels = {c: rng.choices([-3e9, -1.5, -0.1, 0, 1, 2, 3, 96, 98, 1e7], k=rng.randrange(1, 9)) for c in columns}
    rows = []
    for _ in range(90):
        label = rng.choice([0, 0, 1, None])
        rows.append((label, *[rng.choice([*levels[c], None, float("nan")]) for c in columns[:-1]], None))
    rows += rows[:20]
    table = spark.createDataFrame([(r[0], *[None if v is None else float(v) for v in r[1:]]) for r in rows], "y byte, " + ", ".join(f"{c} double" for c in columns))
    found = {}
    for r in risk_bands(table, "y", columns).collect():
        found.setdefault(r["column_name"], []).append(tuple(r)[1:])
    for i, column in enumerate(columns):
        pairs = [(r[i + 1], r[0]) for r in rows if r[0] is not None and r[i + 1] is not None and r[i + 1] == r[i + 1]]
        assert sorted(found.get(column, [])) == plain(pairs), column
    assert risk_bands(table.limit(0), "y", columns).count() == 0
