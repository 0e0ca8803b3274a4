"""Correlations on small rows whose answers are known."""

import pytest

from hourloom.operators import correlation
from hourloom.operators.correlation import correlations


def _found(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c int")
    return {(r["column_a"], r["column_b"]): (r["n"], r["pearson"], r["spearman"]) for r in correlations(df, ["a", "b", "c"]).collect()}


def test_gaps_ties_and_constant_columns(spark):
    nan = float("nan")
    rows = [(1.0, 1.0, 7), (2.0, 8.0, 7), (3.0, 27.0, 7), (4.0, nan, 7), (nan, 5.0, None), (None, None, 7)]
    found = _found(spark, rows)
    n, pearson, spearman = found["a", "b"]
    assert n == 3 and spearman == pytest.approx(1) and pearson == pytest.approx(0.9663, abs=1e-3)
    assert found["a", "c"] == (4, None, None)
    assert found["b", "c"] == (3, None, None)


def test_empty_table_lists_every_pair(spark):
    assert _found(spark, []) == dict.fromkeys([("a", "b"), ("a", "c"), ("b", "c")], (0, None, None))


def test_rare_values_are_ranked_like_frequent_ones(spark, monkeypatch):
    rows = [(float(i % 7), float(i * i % 11), i % 3) for i in range(60)]
    expected = _found(spark, rows)
    monkeypatch.setattr(correlation, "FEW_VALUES", 0)
    monkeypatch.setattr(correlation, "ROWS_TOGETHER", 7)
    found = _found(spark, rows)
    for pair, numbers in expected.items():
        assert found[pair] == pytest.approx(numbers)


def test_columns_with_many_values_and_gaps(spark, monkeypatch):
    rows = [(None if i % 5 == 0 else float(i % 31), float("nan") if i % 7 == 0 else float(i * i % 101), None if i % 11 == 0 else i % 3) for i in range(300)]
    expected = _found(spark, rows)
    monkeypatch.setattr(correlation, "FEW_VALUES", 10)
    monkeypatch.setattr(correlation, "ROWS_TOGETHER", 20)
    shuffled = []
    ranked = correlation._rank_many
    monkeypatch.setattr(correlation, "_rank_many", lambda rows, many, *rest: shuffled.extend(many) or ranked(rows, many, *rest))
    found = _found(spark, rows)
    assert shuffled == [0, 1]
    for pair, numbers in expected.items():
        assert found[pair] == pytest.approx(numbers)
