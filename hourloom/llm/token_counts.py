"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are never recomputed from the corpus. A batch of changes adds its inserts,
subtracts its deletes, and does both where a count is revised; the batch is summed
and appended to the rollup under its name. However often a batch is committed, one
attempt counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from hourloom.llm.frames import small_batches, without
from hourloom.llm.tokens import read_ranks, tokenizer

KEYS = ["source", "lang", "tokenizer"]
ROLLUP = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, version: str, rank_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` and the name of the ``tokenizer`` in place of the text.
    A null or empty text has 0 tokens; columns of the two names are replaced."""
    docs = without(docs, "tokens", "tokenizer")
    rest = StructType([f for f in docs.schema if f.name != text_col])
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = tokenizer(ranks.value).encode, to_arrow_schema(rest)
        for batch in small_batches(batches, text_col, 2 << 20):
            sizes = pa.array([len(encode(t or "")) // 4 for t in batch.column(text_col).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name).cast(f.type) for f in kind), sizes], [*kind.names, "tokens"])

    return docs.mapInArrow(count, StructType([*rest.fields, StructField("tokens", LongType())])).withColumn("tokenizer", F.lit(version))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that turn the counts of ``before`` into those of ``after``. Leave out
    ``before`` for inserts and ``after`` for deletes. Null keys form groups of their own."""

    def signed(counts: DataFrame, sign: int) -> DataFrame:
        return counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))

    parts = [signed(c, s) for c, s in ((before, -1), (after, 1)) if c is not None]
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def commit(path: str, batch: str, signed: DataFrame) -> None:
    """Add the sums of a batch of signed rows to the rollup at ``path``. A repeated
    commit of the same batch, after a lost answer for instance, changes nothing."""
    sums = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    named = sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), "*")
    named.coalesce(1).write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed
    batches. Groups that have lost all their documents are left out."""
    rows = spark.read.schema(ROLLUP).parquet(path)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(counted, ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter("documents != 0 OR tokens != 0")
