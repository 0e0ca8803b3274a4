"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Every shard has several places on the ring, and a row belongs to the next place
clockwise from its hash. A full shard passes what does not fit on to the next
place, and so on around the ring. As rows are served in ring order, it is enough to
know how many rows each place serves: that is settled on counts per ring cell, a
table of fixed size, and each row then finds its place by its rank on the ring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourloom.llm.frames import unused, without

SHARDS = 16
PLACES = 32
CELL_BITS = 14


def _cell(hashed: Column) -> Column:
    """The ring cell of a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 64 - CELL_BITS)


def _shares(shards: int, slack: float) -> Column:
    """How many of ``total`` rows each shard has room for."""
    total = F.col("total")
    if slack:
        return F.array_repeat(F.ceil(total * (1 + slack) / shards).cast("long"), shards)
    return F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(total / shards).cast("long") + (s < total % shards).cast("long"),
    )


def _serve(places: Column, shares: Column) -> Column:
    """Walk the ring's places with the rows that arrive at each, and list what each
    serves: ranks ``first`` to ``end``, from ``slot`` on in its shard."""
    zero = F.lit(0).cast("long")
    none = F.array().cast("array<struct<first:long,end:long,shard:int,slot:long>>")
    start = F.struct(zero.alias("waiting"), zero.alias("served"), shares.alias("room"), none.alias("parts"))

    def visit(state: Column, place: Column) -> Column:
        shard, room = place["shard"], F.get(state["room"], place["shard"])
        waiting = state["waiting"] + place["rows"]
        taken = F.least(waiting, room)
        end = state["served"] + taken
        part = F.struct(state["served"].alias("first"), end.alias("end"), shard.alias("shard"), (F.get(shares, shard) - room).alias("slot"))
        return F.struct(
            (waiting - taken).alias("waiting"),
            end.alias("served"),
            F.transform(state["room"], lambda r, i: F.when(i == shard, r - taken).otherwise(r)).alias("room"),
            F.when(taken > 0, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
        )

    return F.aggregate(places, start, visit)["parts"]


def _ring(cells: DataFrame, shards: int, slack: float) -> DataFrame:
    """``(cell, base, parts)``: the rank before each cell's first row, and the parts
    that serve its rows. ``cells`` counts rows by cell, as ``(cell, n)``."""
    session = cells.sparkSession
    every = session.range(1 << CELL_BITS, numPartitions=1).withColumnRenamed("id", "cell")
    running = F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = (
        every.join(F.broadcast(cells), "cell", "left")
        .select("cell", F.coalesce("n", F.lit(0)).alias("n"))
        .select("cell", running.alias("end"), (running - F.col("n")).alias("base"))
        .checkpoint()
    )
    clockwise = Window.orderBy("cell", "hash")
    places = (
        session.range(shards * PLACES, numPartitions=1)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("nth"))
        .withColumn("hash", F.xxhash64(F.lit("place"), "shard", "nth"))
        .withColumn("cell", _cell(F.col("hash")))
        .join(F.broadcast(ends), "cell")
        .select(
            F.row_number().over(clockwise).alias("turn"), "shard", (F.col("end") - F.lag("end", 1, 0).over(clockwise)).alias("rows"), "end"
        )
    )
    lap = places.agg(F.array_sort(F.collect_list(F.struct("turn", "shard", "rows"))).alias("lap"), F.max("end").alias("last"))
    behind = F.col("total") - F.col("last")
    again = F.transform("lap", lambda p: F.struct(p["turn"], p["shard"], F.when(p["turn"] == 1, behind).otherwise(0).alias("rows")))
    parts = (
        lap.join(F.broadcast(ends.agg(F.max("end").alias("total"))))
        .select(F.explode(_serve(F.concat("lap", again), _shares(shards, slack))).alias("part"))
        .select("part.*")
    )
    served = ends.alias("c").join(F.broadcast(parts).alias("p"), F.expr("p.first < c.end AND p.end > c.base"))
    return served.groupBy("c.cell", "c.base").agg(F.collect_list(F.struct("p.*")).alias("parts"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in
    each shard), which replace columns of these names.

    With ``slack`` 0 the shards' row counts differ by one at most; otherwise no shard
    holds more than ``1 + slack`` times the mean, and fewer rows leave their own
    place. Rows are placed by id. Rows that share an id, or have none, stand side by
    side on the ring in the order of their other columns, so a repeated task deals out
    the same; they part only where a shard is full. An empty table gives no rows.
    Every column is shuffled once, so pass narrow rows.
    """
    docs = without(docs, "shard", "slot")
    cell, at, key, ring, nth = (unused(docs, c) for c in ("ring_cell", "ring_at", "ring_key", "ring_parts", "ring_nth"))
    hashed = docs.withColumn(at, F.xxhash64(docs[id_col])).withColumn(cell, _cell(F.col(at)))
    cells = _ring(hashed.groupBy(F.col(cell).alias("cell")).agg(F.count("*").alias("n")), shards, slack)
    cells = cells.select(F.col("cell").alias(key), F.struct("base", "parts").alias(ring))
    order = [F.col(at), *(F.col(f"`{f.name}`") for f in docs.schema if not f.dataType.typeName().startswith(("map", "variant")))]
    ranked = hashed.withColumn(nth, F.row_number().over(Window.partitionBy(cell).orderBy(*order)) - 1)
    rank = F.col(ring)["base"] + F.col(nth)
    mine = F.get(F.filter(F.col(ring)["parts"], lambda p: (p["first"] <= rank) & (rank < p["end"])), F.lit(0))
    found = ranked.join(F.broadcast(cells), F.col(cell) == F.col(key))
    slot = mine["slot"] + rank - mine["first"]
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), mine["shard"].alias("shard"), slot.alias("slot"))
