"""Jobs over a folder of corpus tables: each applies one operator to a whole table
and reports, next to ids and counts, checksums of the texts or spans it made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.decontamination import benchmark_passages, contaminated, hit_words
from hourloom.llm.line_dedup import drop_common_lines
from hourloom.llm.packing import pack
from hourloom.llm.personal_data import KINDS, find_personal_data
from hourloom.llm.phrases import mine_phrases
from hourloom.llm.quality import THRESHOLD, quality_scores
from hourloom.llm.secret_scan import find_secrets
from hourloom.llm.sharding import assign_shards
from hourloom.llm.simhash import near_duplicates
from hourloom.llm.token_counts import changes, commit, count_tokens, totals
from hourloom.llm.topk import top_k
from hourloom.llm.word_bpe import decode_texts, encode_texts
from hourloom.session import fresh_dir
from hourloom.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def held_out(id_col: str = "doc_id") -> Column:
    """Marks the fifth of all documents, by a checksum of the id, whose labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that five or more documents share, and report what each document keeps."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, learning from labels outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    scores = quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens and report where each piece lies."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents; each carries its fingerprint and its group's smallest id."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document and judge which documents are contaminated."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(found).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = assign_shards(rows)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole numbers, of every fiftieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("embedding"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep token totals up to date over the life of a corpus: all documents are loaded
    (twice, as after a lost answer), copies of a text are withdrawn, and what is left
    in other languages than English is counted anew with a multilingual vocabulary.
    ``loaded_documents`` and ``loaded_tokens`` are the totals after the load, of the whole
    table; ``documents`` and ``tokens`` those after all changes."""
    path = fresh_dir(spark, "token-totals")
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text", F.sha2("text", 256).alias("copy_of"))
    counts = count_tokens(docs, "english").checkpoint()
    for _ in range(2):
        commit(path, "load", changes(None, counts))
    loaded = totals(spark, path).checkpoint()

    def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
        same = " AND ".join(f"rows.{c} <=> gone.{c}" for c in ("copy_of", "doc_id", "source", "lang"))
        return rows.alias("rows").join(gone.alias("gone"), F.expr(same), "left_anti")

    # One row stays of each text: that of the smallest id, or one without an id if none has any.
    texts, foreign = counts.filter("copy_of IS NOT NULL"), F.col("lang") != "en"
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "source", "lang", "tokens", "tokenizer"))
    firsts = texts.groupBy("copy_of").agg(first.alias("first")).select("copy_of", "first.*").drop("unnamed").checkpoint()
    commit(path, "withdraw copies", changes(texts, firsts))
    left = firsts.unionByName(counts.filter("copy_of IS NULL")).filter(foreign)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    again = count_tokens(without_rows(docs.filter(foreign), without_rows(texts, firsts)), "multilingual", ranks)
    # Rows that are alike in all columns are still there; rows without a text are no copies.
    textless = F.when(F.col("copy_of").isNull(), F.monotonically_increasing_id())
    commit(path, "recount", changes(left, again.withColumn("textless", textless).dropDuplicates(["copy_of", "textless"])))

    zero = F.lit(0).cast("long")
    before = loaded.withColumnsRenamed({"documents": "loaded_documents", "tokens": "loaded_tokens"}).withColumns({"documents": zero, "tokens": zero})
    after = totals(spark, path).withColumns({"loaded_documents": zero, "loaded_tokens": zero})
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens", "loaded_documents", "loaded_tokens")]
    return before.unionByName(after).groupBy("source", "lang", "tokenizer").agg(*sums)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by place; the values themselves are not returned."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "end", F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by strict rules, and all places found."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a vocabulary of word pieces and decode it again."""
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    decoded = decode_texts(encoded)
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256).alias(f"{column}_sha256")
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest("ids"), digest("decoded"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most bound to each other."""
    return mine_phrases(read_table(spark, folder, "documents"))
