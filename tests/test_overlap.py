import random
from itertools import combinations

import pytest

from hourloom.operators.overlap import overlapping_files


@pytest.mark.parametrize("share", [0.5, 0.8, 0.3])
def test_finds_the_pairs_of_a_full_comparison(spark, share):
    rng = random.Random(5)
    words = [None, "", "NA", *[str(i) for i in range(40)]]
    files = {f"f{i}": [(rng.choice(words), rng.choice(["", None, "x"])) for _ in range(rng.randrange(1, 25))] for i in range(40)}
    for i in range(60):
        source = rng.choice(list(files.values()))
        lines = [line for line in source if rng.random() < 0.8] or source
        files[f"g{i}"] = rng.sample(lines, len(lines)) + [(rng.choice(words), "new")] * rng.randrange(4)
    files |= {f"copy{i}": files["f0"] * 2 for i in range(5)} | {"é": files["f1"], "null": [(None, "")], "empty": [("", None)]}
    rows = [(name, i, *line) for name, lines in files.items() for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "path string, row_no int, a string, b string").repartition(5)

    expected = set()
    for one, two in combinations(sorted(files), 2):
        a, b = set(files[one]), set(files[two])
        if len(a & b) / len(a | b) >= share:
            expected.add((one, two, len(a), len(b), len(a & b), len(a & b) / len(a | b)))
    found = [tuple(r) for r in overlapping_files(table, share, ["a", "b"], "path").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert len(expected) > 30
    assert overlapping_files(table.limit(0), share, ["a", "b"], "path").count() == 0
