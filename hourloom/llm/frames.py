"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.session import fresh_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    lower = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in lower])


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Id and text hash of a row, which tell rows apart that share an id or have none.
    In order, smaller ids come first and rows without one last."""
    id_ = docs[id_col]
    return F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), F.xxhash64(docs[text_col]).alias("mark"))


def matching_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys.key`` (``how`` left_semi) or is not (left_anti)."""
    named = keys.select(F.col("key.id").alias("__id"), F.col("key.mark").alias("__mark")).distinct()
    return docs.join(named, docs[id_col].eqNullSafe(named["__id"]) & (F.xxhash64(docs[text_col]) == named["__mark"]), how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, so that its
    lineage ends there and a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at
    most (one longer text stands alone), so that memory follows the limit."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = max(1, batch.num_rows * limit // max(1, batch.column(column).nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
