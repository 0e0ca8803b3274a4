"""Remove lines that many documents share, such as licences, menus and footers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from hourloom.llm.frames import small_batches, unused, utf8, without

MIN_CHARS = 40
MIN_DOCS = 5
HOT_LINES = 1000


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """A 128-bit hash for each line of a text, null for lines shorter than
    ``min_chars`` characters. Lines are compared without ASCII white space at
    their ends and with A-Z as a-z."""
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _document_keys(min_chars: int):
    """One row for each distinct key of a document."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [sorted({k for k in line_keys(t, min_chars) if k}) for t in utf8(batch.column("text"))]
            rows = pa.array([i for i, x in enumerate(found) for _ in x], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([k for x in found for k in x], pa.binary()), batch.column("id").take(rows)], ["key", "id"])

    return keys


def _rebuild(text_col: str, drop_col: str, schema: StructType, min_chars: int):
    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)
        for batch in small_batches(batches, text_col):
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(utf8(batch.column(text_col)), batch.column(drop_col).to_pylist(), strict=True):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if drop:
                    gone = set(drop)
                    lines = [x for x, k in zip(lines, line_keys(text, min_chars), strict=True) if k not in gone]
                    text = b"\n".join(lines)
                texts.append(text.decode())
                n_dropped.append(n_lines[-1] - len(lines))
            made = {text_col: texts, "n_lines": n_lines, "n_dropped": n_dropped}
            columns = [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name).cast(f.type) for f in kind]
            yield pa.RecordBatch.from_arrays(columns, schema=kind)

    return rebuild


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share, and with
    ``n_lines`` (before) and ``n_dropped``, which replace columns of these names.

    A shared line stays in the document with the largest id that holds it, each time
    it stands there. Lines of fewer than ``min_chars`` characters always stay. The
    other lines keep their order. A null text is one empty line and comes back empty.
    Rows that share an id count as one document; rows without an id are left whole
    and not counted.

    Only a hash for each distinct long line of a document is shuffled to count it, in
    partial sums first. The ``HOT_LINES`` most common lines are then sent to all tasks,
    so a line that a third of the documents hold is met where its documents are, and
    no other line can fill a task. The texts move once, to meet the hashes they lose.
    """
    docs = without(docs, "n_lines", "n_dropped")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).filter("id IS NOT NULL")
    id_type = rows.schema["id"].dataType.simpleString()
    keys = rows.mapInArrow(_document_keys(min_chars), f"key binary, id {id_type}").distinct().checkpoint()
    counts = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
    common = counts.filter(F.col("n") >= min_docs).checkpoint()
    hot = F.broadcast(common.orderBy(F.desc("n"), "key").limit(HOT_LINES))
    held = keys.join(hot, "key").union(keys.join(hot, "key", "left_anti").join(common, "key"))
    drop_id, drop_keys = unused(docs, "drop_id"), unused(docs, "drop_keys")
    drops = held.filter("id != keeper").groupBy(F.col("id").alias(drop_id)).agg(F.collect_set("key").alias(drop_keys))
    joined = docs.join(drops, docs[id_col] == drops[drop_id], "left").drop(drop_id)
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return joined.mapInArrow(_rebuild(text_col, drop_keys, schema, min_chars), schema)
