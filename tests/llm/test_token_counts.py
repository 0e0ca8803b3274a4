import uuid

from pyspark.sql import functions as F

from hourloom.llm import jobs
from hourloom.llm.token_counts import changes, commit, count_tokens, totals
from hourloom.session import shared_dir


def test_totals_follow_signed_changes(spark, docs):
    path = f"{shared_dir(spark)}/rollup-{uuid.uuid4().hex}"
    first = count_tokens(docs([(1, "one two"), (2, None), (2, None), (3, "")]).withColumn("tokens", F.lit("x")), "v1")
    commit(path, "load", changes(None, first))
    commit(path, "load", changes(None, first))
    read = lambda: {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in totals(spark, path).collect()}
    assert read() == {("web", "en", "v1"): (4, 2)}
    revised = first.filter("doc_id = 1").withColumn("tokenizer", F.lit("v2")).withColumn("tokens", F.lit(5).cast("long")).withColumn("lang", F.lit(None).cast("string"))
    commit(path, "recount", changes(first.filter("doc_id = 1"), revised))
    assert read() == {("web", "en", "v1"): (3, 0), ("web", None, "v2"): (1, 5)}
    commit(path, "withdraw", changes(first.filter("doc_id != 1"), None))
    commit(path, "nothing", changes(None, first.limit(0)))
    assert read() == {("web", None, "v2"): (1, 5)}


def test_job_counts_the_whole_table_and_rows_without_an_id(spark, docs, tmp_path):
    english = docs([(1, "one two"), (2, "one two"), (2, "one two"), (None, "one"), (None, None)])
    german = docs([(None, "eins"), (None, "zwei"), (None, "zwei"), (3, "drei"), (3, "drei"), (None, "drei"), (4, None), (5, None)])
    english.union(german.withColumn("lang", F.lit("de"))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.token_counts(spark, str(tmp_path)).collect()
    assert {(r["lang"], r["tokenizer"]): (r["loaded_documents"], r["documents"]) for r in rows} == {
        ("en", "english"): (5, 3),
        ("de", "english"): (8, 0),
        ("de", "multilingual"): (0, 5),
    }
    assert {r["tokens"] for r in rows if r["documents"] == 0} == {0}
    assert all(r["tokens"] > 0 for r in rows if r["documents"])
