"""Files that share many of their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.schema import ATTRIBUTES, SOURCE_FILE

LINE = ["line", "line_too"]


def _distinct_lines(rows: DataFrame, columns: Sequence[str], file: str) -> DataFrame:
    """Each line of each file once, as 128 bits of hash. JSON tells null from empty text."""
    text = F.to_json(F.array(*columns))
    return rows.select(F.col(file).alias("path"), F.xxhash64(text).alias("line"), F.xxhash64(F.lit(1), text).alias("line_too")).distinct()


def overlapping_files(rows: DataFrame, share: float = 0.5, columns: Sequence[str] = ATTRIBUTES, file: str = SOURCE_FILE) -> DataFrame:
    """Pairs of files whose common lines are at least ``share`` of the distinct lines of both.

    ``path_a, path_b`` (the smaller path first), ``lines_a, lines_b, shared_lines, similarity``.
    A line is the exact text of ``columns``; order and repeats within a file do not matter.

    Files with the same lines are compared once, through one of them. The others are sorted
    by how rare their lines are: two files can only be similar if they meet in one of their
    rarest lines, so only those are joined. Most files have too many lines of their own to be
    like any other and drop out before that.
    """
    lines = _distinct_lines(rows, columns, file).checkpoint()
    content = ["n", "mark", "mark_too"]
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("line").alias("mark"), F.bit_xor("line_too").alias("mark_too"))
    alike = files.groupBy(*content).agg(F.min("path").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = files.join(alike, content).select("path", "first", "n", "copies").checkpoint()

    firsts = members.where("path = first").select("path", "n")
    common = lines.join(firsts, "path").groupBy(*LINE).agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    shared = lines.join(firsts, "path").join(common, LINE).checkpoint()
    # A file's lines that no other file has are its rarest; they take the first places.
    least = F.ceil(share * F.col("n") - 1e-9)
    able = shared.groupBy("path").agg(F.count(F.lit(1)).alias("met"), F.first("n").alias("n")).where(F.col("met") >= least).select("path", "met")
    order = Window.partitionBy("path").orderBy("files", *LINE)
    placed = shared.join(able, "path").withColumn("place", F.col("n") - F.col("met") + F.row_number().over(order))
    placed = placed.where(F.col("place") <= F.col("n") - least + 1).select("path", "n", "place", *LINE).checkpoint()

    small, large = (placed.select(*LINE, *[F.col(c).alias(f"{c}_{side}") for c in ("path", "n", "place")]) for side in ("s", "l"))
    # From the first line that two files have in common, no more than the rest of the shorter can follow.
    most = 1 + F.least(F.col("n_s") - F.col("place_s"), F.col("n_l") - F.col("place_l"))
    enough = (1 + share) * most >= share * (F.col("n_s") + F.col("n_l")) - 1e-9
    ordered = F.struct("n_s", "path_s") < F.struct("n_l", "path_l")
    met = small.join(large, LINE).where(ordered & enough).select("path_s", "path_l", "n_s", "n_l").distinct()
    ours, theirs = (shared.select(*LINE, F.col("path").alias(f"path_{side}")) for side in ("s", "l"))
    counted = met.join(ours, "path_s").join(theirs, ["path_l", *LINE]).groupBy("path_s", "path_l", "n_s", "n_l").agg(F.count(F.lit(1)).alias("shared_lines"))

    same = members.where("path = first AND copies > 1").select(F.col("path").alias("path_s"), F.col("path").alias("path_l"), F.col("n").alias("n_s"), F.col("n").alias("n_l"), F.col("n").alias("shared_lines"))
    similarity = F.col("shared_lines") / (F.col("n_s") + F.col("n_l") - F.col("shared_lines"))
    found = counted.union(same).withColumn("similarity", similarity).where(F.col("similarity") >= share)
    one, two = (members.select(F.col("first").alias(f"path_{side}"), F.col("path").alias(name)) for side, name in (("s", "one"), ("l", "two")))
    pairs = found.join(one, "path_s").join(two, "path_l").where("path_s != path_l OR one < two")
    forward = F.col("one") < F.col("two")
    return pairs.select(
        F.least("one", "two").alias("path_a"), F.greatest("one", "two").alias("path_b"),
        F.when(forward, F.col("n_s")).otherwise(F.col("n_l")).alias("lines_a"),
        F.when(forward, F.col("n_l")).otherwise(F.col("n_s")).alias("lines_b"),
        "shared_lines", "similarity",
    )
