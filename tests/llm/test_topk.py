import random

from pyspark.sql import functions as F

from hourloom.llm.topk import top_k


def plain(vectors, queries, k):
    out = []
    for q, v in dict(queries).items():
        scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_matches_plain_search(spark):
    rng = random.Random(1)
    for size, n in ((40, 3000), (30_000_000, 300), (1, 200)):
        rows = [(i, [rng.randint(-size, size) for _ in range(12)]) for i in range(n)]
        rows += [(n, []), (n + 1, rows[0][1]), (n + 2, rows[0][1][:5]), (n + 2, rows[1][1])]
        odd = [(None, [1] * 12), (n + 3, None), (n + 4, [None] * 12)]
        frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").withColumn("rank", F.lit(1)).repartition(3)
        queries = [r for r in rows if r[0] % 20 == 0]
        asked = frame.filter("vec_id % 20 = 0 OR vec_id IS NULL")
        assert sorted(map(tuple, top_k(frame, asked).collect())) == plain(rows, queries, 5)
    assert top_k(frame.limit(0), asked).count() == 0 == top_k(frame, asked.limit(0)).count()
    assert top_k(frame.filter("vec_id < 3"), asked.filter("vec_id = 0"), k=9).count() == 2


def test_least_scores_that_reach_the_result(spark):
    copies = [(i, [3, -2, 5]) for i in range(3000)]
    mixed = [(i, [i % 7, -i % 5, i % 3]) for i in range(3000)]
    for rows in (copies, mixed):
        queries = [(0, rows[0][1]), (5000, [0, 0, 0]), (5001, [1, 1, 1]), (5002, [])]
        vectors, asked = (spark.createDataFrame(r, "vec_id long, embedding array<long>").coalesce(1) for r in (rows, queries))
        assert sorted(map(tuple, top_k(vectors, asked).collect())) == plain(rows, queries, 5)
