import random
from itertools import combinations

from hourloom.operators import identifiers
from hourloom.operators.identifiers import row_identifiers


def plain(rows, columns):
    """Tries every set of columns, the small ones first."""
    rows = {tuple("nan" if v != v else v for v in r) for r in rows}
    found = []
    for size in range(1, len(columns) + 1):
        for picked in combinations(range(len(columns)), size):
            if not any(set(f) <= set(picked) for f in found) and len({tuple(r[i] for i in picked) for r in rows}) == len(rows):
                found.append(picked)
    return sorted((",".join(columns[i] for i in f), len(f)) for f in found)


def test_finds_the_same_sets_as_trying_all(spark, monkeypatch):
    monkeypatch.setattr(identifiers, "SAMPLE_ROWS", 20)
    monkeypatch.setattr(identifiers, "SETS_PER_PASS", 5)
    columns = ["a", "b", "c", "d", "e"]
    schema = "a int, b int, c double, d double, e string"
    for seed, n in ((1, 60), (2, 25), (3, 8), (4, 2)):
        rng = random.Random(seed)
        numbers = [None, float("nan"), 0.0, -0.0, 1.5, 2.5, 1e300]
        rows = [(rng.randrange(12), rng.choice([None, 1, 2]), rng.choice(numbers), rng.choice(numbers), rng.choice([None, "", "x", "y"])) for _ in range(n)]
        table = spark.createDataFrame(rows + rows[:2], schema)
        assert sorted(map(tuple, row_identifiers(table, columns).collect())) == plain(rows, columns)
    single = [(c, 1) for c in columns]
    same = spark.createDataFrame([(1, None, None, 1.0, "x")] * 3, schema)
    assert sorted(map(tuple, row_identifiers(same, columns).collect())) == single
    assert sorted(map(tuple, row_identifiers(same.limit(0), columns).collect())) == single


def test_rows_told_apart_by_the_common_columns_are_not_compared_further(spark):
    rows = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (2, "x", 3), (None, "x", 4), (None, "x", 5), (3, "y", 6)], "a int, b string, c int")
    assert sorted(r.c for r in identifiers.agreeing_in(rows, 0b011).collect()) == [1, 2, 4, 5]
    assert identifiers.agreements(rows, [0b001, 0b011]) == {0b011}
