"""Operators on a six-row golden file and on hand-made edge cases.

All rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from hourloom.functions import hours as H
from hourloom.functions.values import is_missing, to_target
from hourloom.operators import impute, profile, quality
from hourloom.operators.stats import exact_quantiles, mode_value
from hourloom.schema import CSV_SCHEMA, TARGET_TYPES

GOLDEN = [
    "1,1,0.75,30,2,0.5,4000,6,0,1,0,2",
    "2,0,0.25,40,0,0.25,NA,4,0,0,0,NA",
    "3,0,0.5,0,0,1.5,1e+05,4,0,2,0,0",
    "4,1,0.125,50,98,0.75,2000,0,98,0,98,0",
    "5,0,5000,60,0,2,6000,9,0,12,0,13",
    "6,0,0.375,70,1,NAN,NA,4,0,1,0,1",
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for line in GOLDEN:
        parts = line.split(",")
        rows.append((int(parts[0]), *parts[1:]))
    return spark.createDataFrame(rows, CSV_SCHEMA)


def test_conversion_rules(spark):
    vals = ["1e+05", "2.5", "-2.5", " 7 ", "abc", "Y", "3000000000", "", "NA", "xNAy",
            "na", "NaN", "4,500", " 7", "７", "7\n", "1e400"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = df.select(
        "v",
        to_target("v", TARGET_TYPES["age"]).alias("i"),
        to_target("v", TARGET_TYPES["debt_ratio"]).alias("f"),
        is_missing("v").alias("m"),
    ).collect()
    got = {r["v"]: (r["i"], r["m"]) for r in out}
    assert got["1e+05"] == (100000, False)
    assert got["2.5"][0] == 3 and got["-2.5"][0] == -3 and got[" 7 "][0] == 7
    for bad in ("abc", "Y", "3000000000", "na", "NaN", "4,500", " 7", "７", "7\n"):
        assert got[bad] == (None, False), bad
    for missing in ("", "NA", "xNAy"):
        assert got[missing] == (None, True)
    floats = {r["v"]: r["f"] for r in out}
    assert floats["1e400"] is None and floats["2.5"] == 2.5


def test_label_fits_tinyint(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("200",), ("Y",)], "v string")
    got = [r[0] for r in df.select(to_target("v", TARGET_TYPES["serious_dlqin2yrs"])).collect()]
    assert got == [1, 1, None, None]


def test_quantiles_and_mode(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (r["q0"], r["q1"], r["q2"]) == (1.75, 2.5, 4.75)
    m = spark.createDataFrame([(3,), (3,), (1,), (1,), (None,), (None,), (None,)], "v int")
    assert mode_value(m, "v").first()["mode"] == 1


def test_empty_and_degenerate(spark):
    empty = spark.createDataFrame([], "a int, b float")
    np_rows = profile.null_profile(empty).collect()
    assert all(r["null_count"] == 0 and r["null_rate"] is None for r in np_rows)
    assert profile.positive_rate(empty, "a").first()["positive_rate"] is None
    assert profile.box_stats(empty, "b").first()["n"] == 0
    nulls = spark.createDataFrame([(None,), (None,)], "a int")
    assert [r["a"] for r in impute.impute_median(nulls, "a").collect()] == [None, None]
    const = spark.createDataFrame([(5,), (5,), (5,)], "a int")
    h = profile.histogram(const, ["a"]).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in h] == [(4.5, 5.5, 3)]


def test_hour_keys(spark):
    df = spark.createDataFrame(
        [("2024-03-05T19:00:07+09:00",), ("2024-03-05T10:00:00.123Z",),
         ("2024-03-05 10:00:00",), ("2024-02-30T10:00:00Z",), (None,), ("garbage",)],
        "t string",
    )
    keys = [r[0] for r in df.select(H.hour_key("t")).collect()]
    assert keys == ["2024030510", "2024030510", "2024030510", None, None, None]
    lag = df.select(H.hour_key("t", 1)).first()[0]
    assert lag == "2024030509"
    k = spark.createDataFrame([("2022130509",), ("2024031509",), ("2024031524",)], "k string")
    valid = [r[0] for r in k.select(H.key_is_valid("k")).collect()]
    assert valid == [False, True, False]
    path = k.select(H.partition_path("landing", "k")).collect()
    assert path[1][0] == "landing/yyyy=2024/mm=03/dd=15/hh=09/" and path[0][0] is None


def test_impute_normal_is_repeatable(spark):
    rows = [(f"f{i % 7}", i, None if i % 3 == 0 else 1000 + i * 37) for i in range(200)]
    df = spark.createDataFrame(rows, "source_file string, row_no long, v int")
    key = F.concat("source_file", F.lit(":"), F.col("row_no").cast("string"))
    a = {(r[0], r[1]): r[2] for r in impute.impute_normal(df, "v", key).collect()}
    b = {(r[0], r[1]): r[2] for r in impute.impute_normal(df.repartition(7), "v", key).collect()}
    assert a == b
    assert all(a[(f"f{i % 7}", i)] == 1000 + i * 37 for i in range(200) if i % 3)


def test_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    vals = np.concatenate([
        rng.lognormal(0, 2, 2000), -rng.random(300), np.zeros(200),
        rng.integers(0, 5, 500).astype(float), [8.0, 16.0, 0.5, 1e-300, -1e300],
    ])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame(
        [(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double"
    )
    probs = [0.0, 0.25, 0.333, 0.5, 0.75, 1.0]
    for r in exact_quantiles(df, "v", probs, keys=["g"]).collect():
        x = vals[groups == r["g"]]
        assert r["n"] == len(x)
        got = [r[f"q{i}"] for i in range(len(probs))]
        assert np.allclose(got, np.quantile(x, probs), rtol=1e-12, atol=0)
    both = exact_quantiles(df, "v", probs).first()
    assert np.allclose([both[f"q{i}"] for i in range(len(probs))], np.quantile(vals, probs), rtol=1e-12, atol=0)


def test_long_and_zero_numbers(spark):
    import time

    texts = ["2.4999999999999999999", "-2.5", "0e50", "-0.0E-99", "1" * 8000 + "x", "0" * 8000 + "7", ".", "1e-99999999", "1e99999999"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").coalesce(1)
    start = time.monotonic()
    got = [r[0] for r in df.select(to_target("v", TARGET_TYPES["age"])).collect()]
    assert got == [2, -3, 0, 0, None, 7, None, 0, None]
    assert time.monotonic() - start < 10


def test_deviation_of_large_values(spark):
    rows = [(10**10 + i % 3,) for i in range(999)]
    df = spark.createDataFrame(rows, "v long")
    stats = impute._mean_and_stddev(df, "v").first()
    assert stats["_mean"] == 10**10 + 1 and abs(stats["_sd"] - (666 / 998) ** 0.5) < 1e-12
    assert impute._mean_and_stddev(df.limit(0), "v").first()["_mean"] is None
