"""The delinquency model ranks applicants it has not seen and keeps every row."""

import random

from hourloom.operators import risk
from hourloom.operators.risk import area_under_roc, default_risk
from hourloom.schema import ATTRIBUTES, TYPED_SCHEMA


def applicants(spark, n):
    rng = random.Random(5)
    rows = []
    for _ in range(n):  # made up: late payers default far more often
        late = rng.choice([0, 0, 0, 1, 3])
        label = int(rng.random() < (0.6 if late else 0.05))
        income = rng.choice([None, rng.randrange(1000, 9000)])
        rows.append((label, rng.random(), rng.randrange(0, 90), late, rng.random(), income, 4, 0, 1, 0, rng.choice([None, 0, 2])))
    return rows, spark.createDataFrame(rows, TYPED_SCHEMA)


def test_scores_every_row_and_ranks_unseen_ones(spark):
    rows, df = applicants(spark, 3000)
    odd = [(None,) * 11, (None, float("nan"), *rows[0][2:]), rows[0], rows[0]]
    scored = default_risk(df.union(spark.createDataFrame(odd, TYPED_SCHEMA)), trees=10, depth=5).cache()
    assert scored.columns == [*ATTRIBUTES, "held_out", "default_probability"]
    got = scored.collect()
    assert len(got) == 3004 and all(0 <= r["default_probability"] <= 1 for r in got)
    assert 0.15 < sum(r["held_out"] for r in got) / len(got) < 0.25
    assert len({(r["held_out"], r["default_probability"]) for r in got if r["age"] == rows[0][2] and r["debt_ratio"] == got[0]["debt_ratio"]
                and r[1] == got[0][1]}) == 1
    assert area_under_roc(scored) > 0.75


def test_one_label_or_no_rows(spark):
    _, df = applicants(spark, 50)
    alone = default_risk(df.where("serious_dlqin2yrs = 0"))
    assert {r["default_probability"] for r in alone.collect()} == {0.0} and area_under_roc(alone) is None
    assert default_risk(df.limit(0)).count() == 0


def test_more_rows_give_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(risk, "TASK_ROWS", 50)
    _, df = applicants(spark, 400)
    scored = default_risk(df.coalesce(1), trees=2, depth=2)
    assert scored.rdd.getNumPartitions() == 9 and scored.count() == 400
