"""Properties of the jobs on the real tables, and checks of their physical plans."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourloom.operators import profile, quality
from hourloom.plans import analysis, hours, raw
from hourloom.schema import UTILIZATION
from hourloom.sources.tables import LOAN_APPLICANTS, read_table

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, SCALE)


@pytest.fixture(scope="module")
def loans(spark, folder):
    return read_table(spark, folder, LOAN_APPLICANTS)


def _within_rank(sorted_vals, value, p, slack):
    n = len(sorted_vals)
    target = p * (n - 1)
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right") - 1
    return hi >= lo and lo - slack <= target <= hi + slack


def test_box_split_is_exact(loans):
    out = profile.box_outliers(loans, UTILIZATION)
    kept = quality.remove_outliers(loans, UTILIZATION)
    assert out.count() + kept.count() == loans.count()
    assert out.unionAll(kept).exceptAll(loans).count() == 0


def test_histogram_counts_sum_to_n(spark, folder, loans):
    h = analysis.histogram(spark, folder)
    sums = {r["column_name"]: r["s"] for r in h.groupBy("column_name").agg(F.sum("count").alias("s")).collect()}
    for c, s in sums.items():
        assert s == loans.where(F.col(c).isNotNull()).count()


def test_approx_quartiles_are_within_rank_bound(spark, folder, loans):
    vals = {
        c: np.sort(np.array([r[0] for r in loans.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]))
        for c in loans.columns
    }
    for r in analysis.approx_describe(spark, folder).collect():
        v = vals[r["column_name"]]
        slack = 0.001 * len(v)
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within_rank(v, r[key], p, slack), (r["column_name"], key)
        assert r["p25"] <= r["p50"] <= r["p75"]
    box = analysis.approx_box_stats(spark, folder).first()
    u = vals[UTILIZATION]
    assert _within_rank(u, box["q1"], 0.25, 0.001 * len(u))
    assert box["outliers"] == int(((u < box["lower_fence"]) | (u > box["upper_fence"])).sum())
    med = {r["monthly_income"] for r in analysis.approx_impute_median(spark, folder).collect()}
    inc = vals["monthly_income"]
    fills = med - set(inc.tolist())
    assert len(fills) <= 1
    for m in fills:
        assert _within_rank(inc, m, 0.5, 0.001 * len(inc))


def test_describe_matches_numpy(spark, folder, loans):
    for r in analysis.describe(spark, folder).collect():
        v = np.array([x[0] for x in loans.select(F.col(r["column_name"]).cast("double")).collect() if x[0] is not None])
        q = np.quantile(v, [0.25, 0.5, 0.75])
        assert np.allclose([r["p25"], r["p50"], r["p75"]], q, rtol=0, atol=1e-9)
        assert np.isclose(r["stddev"], v.std(ddof=1))


def test_no_python_udfs_in_plans(spark, folder):
    jobs = [analysis.describe, analysis.box_stats, raw.cast_to_target, raw.impute_normal,
            hours.reconcile_counts_by_hour, hours.hour_status]
    for job in jobs:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = analysis.filter_equals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(serious_dlqin2yrs), EqualTo(serious_dlqin2yrs,1)]" in plan
    plan = analysis.class_balance(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<serious_dlqin2yrs:tinyint>" in plan
