"""Find credentials in texts, with a random forest that removes false alarms.

Any long run of key-like characters is a candidate, and so is whatever is assigned to
a name that stands for a credential, however short and with any signs. What tells a credential from a
long word, a file name or a count is learnt from labelled findings: its length, how often it
changes between letters and digits, how much of it are words of the corpus, where the
document comes from, and the words beside it, but not the name that it is assigned to.
All of it are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_NAMED = r"(?i:(?:token|secret|passw(?:or)?d|api[_-]?key|credential)s?)[\"']?\s*+[=:]++>?\s*+[\"']?"
ASSIGNMENT = _NAMED + r"(?=[^\s\"'])"
ASSIGNED = _NAMED + "$"
# Up to the closing quote of the line.
_QUOTED = r"""(?<=")(?:[^"\\\r\n]|\\.)++(?=")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')"""
# Up to white space, without closing signs, or to the next assignment of a list such as a=1&b=2.
# A row of signs is read once, however long it is.
_PLAIN = r"""(?:[^\s.,;&)\]}>"']|(?:[.)\]}>"']|[,;&](?![\w.-]++=))++(?=\S))++"""
# A long run ends where an assignment begins, so that it cannot swallow one.
_RUN = rf"(?=[A-Za-z0-9+/_=-]{{20}})(?:(?!{ASSIGNMENT})[A-Za-z0-9+/_=-]){{20,}}+"
CANDIDATE = f"{ASSIGNMENT}(?:{_QUOTED}|{_PLAIN})|{_RUN}"
CONTEXT = 60
TRAIN_ROWS = 10_000
WORD_TEXTS = 5
# What stands in many harmless lines, such as "tokens: 4,096".
PLAIN_NUMBER = r"^[+-]?[0-9][0-9.,]*%?$"
NUMBERS = ["length", "transitions", "digits", "variety", "word_share"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text, with the characters around it. ``start`` and
    ``end`` count characters from 0, the end exclusive."""
    text = docs[text_col]
    rows = docs.filter(text.rlike(CANDIDATE)).select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), docs[path_col].cast("string").alias("path"),
        F.split(text, CANDIDATE, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"),
    )
    # The name before an assigned value belongs to the text around it.
    rows = rows.withColumn("names", F.transform("found", lambda value: F.regexp_extract(value, f"^{ASSIGNMENT}", 0))).select(
        "row", "id", "path",
        F.transform("gaps", lambda gap, i: F.concat(gap, F.coalesce(F.get("names", i), F.lit("")))).alias("gaps"),
        F.transform("found", lambda value, i: F.substr(value, F.length(F.get("names", i)) + 1)).alias("found"),
    )
    around = F.transform("found", lambda value, i: F.struct(
        value.alias("value"), F.length(F.get("gaps", i)).alias("gap"),
        F.substring(F.get("gaps", i), -CONTEXT, CONTEXT).alias("before"), F.substring(F.get("gaps", i + 1), 1, CONTEXT).alias("after"),
    ))
    each = rows.select("row", "id", "path", F.posexplode(around)).select("row", "id", "path", "pos", "col.*").checkpoint()
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    return each.withColumn("end", end.cast("long")).withColumn("start", F.col("end") - F.length("value")).drop("row", "pos", "gap")


def _letter_runs(text: Column) -> Column:
    """The runs of four or more letters, in lower case; ``someName`` is two runs."""
    runs = F.split(text, r"[^\p{L}]+|(?<=\p{Ll})(?=\p{Lu})")
    return F.transform(F.filter(runs, lambda run: F.length(run) >= 4), F.lower)


def corpus_words(docs: DataFrame, text_col: str = "text", min_texts: int = WORD_TEXTS) -> DataFrame:
    """``word`` for each run of letters that stands in ``min_texts`` different texts or
    more (64 at most). Copies of a text count once, so a key does not become a word by
    being copied. Each text marks one of 64 bits, so a word in barely enough texts can
    be missed."""
    text = docs[text_col]
    bit = F.expr("shiftleft(1L, cast(pmod(mark, 64) AS int))")
    each = docs.select(F.xxhash64(text).alias("mark"), F.explode(F.array_distinct(_letter_runs(text))).alias("word"))
    return each.groupBy("word").agg(F.bit_count(F.bit_or(bit)).alias("texts")).filter(F.col("texts") >= min_texts).select("word")


def with_known(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with ``known``, the number of characters of each value that are in ``words``."""
    runs = found.select("value").distinct().select("value", F.explode(_letter_runs(F.col("value"))).alias("word"))
    known = runs.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    return found.join(known, "value", "left").withColumn("known", F.coalesce("known", F.lit(0)))


def _word(text: Column, pattern: str) -> Column:
    return F.lower(F.regexp_extract(text, pattern, 1))


def features(found: DataFrame) -> DataFrame:
    """``found``, with its ``known`` characters, and the numbers and words that the forest looks at."""
    value = F.col("value")
    length = F.length(value)
    before = F.regexp_replace("before", ASSIGNED, "")
    changes = F.length(F.regexp_replace(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", " ")) - length
    return found.select(
        "*",
        length.cast("double").alias("length"),
        (changes / length).alias("transitions"),
        (F.length(F.regexp_replace(value, "[^0-9]+", "")) / length).alias("digits"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("variety"),
        (F.col("known") / length).alias("word_share"),
        F.coalesce("path", F.lit("")).alias("from"),
        _word(before, r"(\w+)\W*$").alias("word_before"),
        _word(F.col("after"), r"^\W*(\w+)").alias("word_after"),
    )


def assigned(found: DataFrame) -> DataFrame:
    """Findings labelled by how they are written: 1 where a value is assigned to a name
    that stands for a credential, unless it is a plain number or at least half of it are
    words of the corpus, else 0. The forest sees neither the name nor the sign behind it."""
    harmless = F.col("value").rlike(PLAIN_NUMBER) | (2 * F.col("known") >= F.length("value"))
    return found.withColumn("label", (F.col("before").rlike(ASSIGNED) & ~harmless).cast("double"))


def scan(labelled: DataFrame, found: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``found`` with ``score``, the share of the forest's votes for a credential.

    Both tables come from ``with_known``; ``labelled`` also has a ``label`` of 0 or 1 (others are ignored). The
    forest learns from ``train_rows`` of each label at most, chosen by hash. With only
    one label, or none, nothing is known to be a false alarm and every score is 1.
    """
    some = [
        labelled.filter(F.col("label") == label).orderBy(F.xxhash64("value", "before", "after"), "start").limit(train_rows) for label in (0, 1)
    ]
    sample = features(some[0].union(some[1])).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return found.withColumn("score", F.lit(1.0))
    hasher = FeatureHasher(inputCols=["from", "word_before", "word_after"], outputCol="words", numFeatures=64)
    every = VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, probabilityCol="votes")
    model = Pipeline(stages=[hasher, every, forest]).fit(sample)
    return model.transform(features(found)).select(*found.columns, vector_to_array("votes")[1].alias("score"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", threshold: float = 0.5, labels: DataFrame | None = None
) -> DataFrame:
    """Credentials in ``docs``: ``(id_col, start, end, value, score)`` for each finding
    that scores ``threshold`` or more. Null and empty texts have none; repeated rows
    are reported each time; a row without an id is reported with a null one.

    ``labels`` are findings that somebody has judged: ``(id_col, start, end, label)``, 1 for a
    credential and 0 for a false alarm. Those at no candidate's place are ignored. Without
    any, the forest learns from how values are written (see ``assigned``).
    """
    found = with_known(candidates(docs, id_col, text_col, path_col).checkpoint(), corpus_words(docs, text_col)).checkpoint()
    if labels is None:
        labelled = assigned(found)
    else:
        judged = labels.select(F.col(id_col).alias("id"), F.col("start").cast("long"), F.col("end").cast("long"), F.col("label").cast("double"))
        labelled = found.join(judged, ["id", "start", "end"]).select(*found.columns, "label")
    scored = scan(labelled, found)
    return scored.filter(F.col("score") >= threshold).select(F.col("id").alias(id_col), "start", "end", "value", "score")
