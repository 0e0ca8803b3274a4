import random

import numpy as np
from pyspark.sql import functions as F

from hourloom.llm.quality import keep_good, quality_scores, train, word_rows


def test_words_share_rows_wherever_they_stand():
    rows, owner = word_rows([b"", b"the cat!!", b" \n", "the été !! THE 12".encode()])
    assert owner.tolist() == [1, 1, 1, 3, 3, 3, 3, 3]
    assert rows[0] == rows[3] and rows[2] == rows[5] and len(set(rows.tolist())) == 6


def test_scores_unseen_documents(spark, docs):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("a", "en", "or", "ist", "ung")]

    def text(good):  # made up: prose against shouting with signs
        picked = rng.choices(words, k=rng.randrange(20, 80))
        return " ".join(picked) if good else " ".join(w.upper() + "!!" for w in picked)

    marks = {i: int(rng.random() < 0.8) for i in range(600)}
    frame = docs([(i, text(m)) for i, m in marks.items()] + [(700, None), (701, ""), (None, "no id"), (5, "twice")])
    labels = spark.createDataFrame([(i, m) for i, m in marks.items() if i % 3] + [(701, None), (None, 1)], "doc_id long, quality int")
    frame = frame.withColumn("score", F.lit("x")).withColumn("label", F.lit(1))
    scores = quality_scores(frame, labels).collect()
    assert len(scores) == 604 and all(0 <= r["score"] <= 1 for r in scores)
    held = [(r["score"] >= 0.3) == marks[r["doc_id"]] for r in scores if r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    assert np.mean(held) > 0.97
    kept = keep_good(frame, labels)
    assert kept.columns == frame.columns and 440 < kept.count() < 540
    assert quality_scores(frame.limit(0), labels).count() == 0


def test_one_class_or_none():
    assert (train(np.zeros((0, 4)), np.zeros(0)).probabilities(np.ones((2, 4))) > 0.99).all()
    assert (train(np.ones((3, 4)), np.zeros(3)).probabilities(np.ones((2, 4))) < 0.01).all()
