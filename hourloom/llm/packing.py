"""Pack tokenized documents into training sequences of fixed length.

Documents are cut into full windows and a rest. Which rests share a window is
planned on the counts of rest lengths alone, a table no longer than the window:
minimum bin slack takes the longest rest and fills the room beside it as closely
as any multiset of the remaining lengths can, by subset sums in a bitset. The
same filling is used as often as the counts allow, so the plan stays small
however many documents there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from hourloom.llm.frames import small_batches, stored
from hourloom.llm.tokens import read_ranks, tokenizer

WINDOW = 2048
END_ID = 1
BROADCAST_ROWS = 1_000_000


def closest_filling(counts: Counter[int], room: int) -> Counter[int]:
    """The multiset of lengths from ``counts`` whose sum comes closest to ``room`` from below."""
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(part, left)
            grown = reach | reach << take * length & mask
            if grown != reach:
                steps.append((length, take, reach))
            reach, left, part = grown, left - take, part * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= take * length
    return used


def plan(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows ``(length, first, end, sequence, each,
    offset)`` say that pieces ``first`` to ``end`` of a length fill sequences from
    ``sequence`` on, ``each`` side by side from ``offset``."""
    left, placed, rows, sequence = Counter(counts), Counter(), [], 0
    while left:
        longest = max(left)
        rest = left - Counter([longest])
        filling = closest_filling(rest, window - longest) + Counter([longest])
        times, offset = min(left[n] // k for n, k in filling.items()), 0
        for length, each in filling.items():
            rows.append((length, placed[length], placed[length] + times * each, sequence, each, offset))
            placed[length] += times * each
            left[length] -= times * each
            offset += length * each
        left += Counter()
        sequence += times
    return rows


def _cut(ranks, id_type: pa.DataType, window: int, end_id: int):
    """Pieces of tokenized documents. ``nth`` numbers the pieces of one length in a task."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(ranks.value).encode, np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in small_batches(batches, "text", 2 << 20):
            owner, starts, pieces, totals, nth = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    owner.append(row)
                    starts.append(at // 4)
                    pieces.append(piece)
                    totals.append(len(ids) // 4)
                    nth.append(seen[len(piece) // 4])
                    seen[len(piece) // 4] += 1
            columns = {
                "id": batch.column("id").take(pa.array(owner)).cast(id_type),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()),
                "ids": pa.array(pieces, pa.binary()),
                "task": pa.array([task] * len(owner), pa.int64()),
                "nth": pa.array(nth, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """All tokens of ``docs`` as pieces of sequences of ``window`` tokens at most.

    Returns a row for each piece: ``id_col``, ``start`` (tokens of its document
    before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit
    token ids), ``sequence_id`` and ``offset`` in the sequence. Every document ends
    with ``end_id``, so an empty or null text is that one token. Repeated rows are
    packed as often as they occur, and an empty table gives no pieces.

    Texts are tokenized once and stored; only counts of lengths reach the driver.
    """
    session = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType
    ranks = session.sparkContext.broadcast(read_ranks(rank_file))
    pieces = stored(
        rows.mapInArrow(
            _cut(ranks, to_arrow_type(id_type), window, end_id),
            f"id {id_type.simpleString()}, start long, length long, doc_tokens long, ids binary, task long, nth long",
        ),
        "pieces",
    )
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if by_task.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = session.createDataFrame(
        plan(counts, window), "slot_length long, first long, end long, sequence long, each long, offset long"
    )
    rank = F.col("base") + F.col("nth")
    nth = F.col("rank") - F.col("first")
    return (
        pieces.join(bases, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
        .select(
            F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids",
            (F.col("sequence") + F.expr("(rank - first) div each")).alias("sequence_id"),
            (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )
