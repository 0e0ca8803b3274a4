from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourloom.llm.sharding import assign_shards


def deal(frame, **options):
    rows = assign_shards(frame, **options).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    return rows, {k: len(s) for k, s in by_shard.items()}


@pytest.mark.parametrize("n", [1, 15, 1003])
def test_counts_differ_by_one_at_most(spark, n):
    rows, sizes = deal(spark.range(n).withColumnRenamed("id", "doc_id"))
    assert len(rows) == n and len({r["doc_id"] for r in rows}) == n
    assert max(sizes.values()) - (min(sizes.values()) if n >= 16 else 0) <= 1


def test_slack_bounds_loads_and_movement(spark):
    frame = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, sizes = deal(frame, shards=8, slack=0.2)
    after, grown = deal(frame, shards=9, slack=0.2)
    assert max(sizes.values()) <= 600 and max(grown.values()) <= 534
    was = {r["doc_id"]: r["shard"] for r in before}
    assert sum(was[r["doc_id"]] != r["shard"] for r in after) < 2000


def test_odd_rows(spark, docs):
    frame = docs([(None, "a"), (None, "a"), (1, None), (1, None), (2, "b")]).withColumn("slot", F.lit("x")).withColumn("cell", F.lit(1))
    rows, sizes = deal(frame, shards=2)
    assert sizes == {0: 3, 1: 2} and Counter(r["doc_id"] for r in rows) == {None: 2, 1: 2, 2: 1}
    assert assign_shards(frame.limit(0)).count() == 0
