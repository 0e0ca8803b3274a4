"""Predict serious delinquency from the other attributes of an applicant.

A random forest learns from four fifths of the applicants. Which fifth is held out
follows from a hash of the attributes, so that repeated rows fall on one side and a
forest is never judged on rows it has seen.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.impute import impute_median, impute_mode, replace_with_median
from hourloom.schema import AGE, ATTRIBUTES, DEPENDENTS, INCOME, LABEL

INPUTS = tuple(c for c in ATTRIBUTES if c != LABEL)
_PREFIX = "_input_"
TASK_ROWS = 500_000


def _with_inputs(df: DataFrame) -> DataFrame:
    """``df`` with a filled copy of every input: the median for missing incomes and for
    age 0, the most frequent number of dependents, and -1 for what else is missing."""
    copied = df.select("*", *[F.col(c).alias(_PREFIX + c) for c in INPUTS])
    filled = impute_mode(impute_median(copied, _PREFIX + INCOME), _PREFIX + DEPENDENTS)
    filled = replace_with_median(filled, _PREFIX + AGE)
    known = {_PREFIX + c: F.nanvl(F.coalesce(F.col(_PREFIX + c).cast("double"), F.lit(-1.0)), F.lit(-1.0)) for c in INPUTS}
    return filled.withColumns(known)


def default_risk(df: DataFrame, trees: int = 40, depth: int = 8, seed: int = 17) -> DataFrame:
    """``df`` with ``held_out`` and ``default_probability``, the forest's mean share of
    delinquent applicants among those alike.

    Rows without a label are scored but never learnt from. If the rows to learn from
    have one label only, that label is the probability, and 0 if there are none.
    """
    held_out = F.pmod(F.xxhash64(*INPUTS), F.lit(5)) == 0
    # The forest keeps the rows of a task together in memory, so more rows need more tasks.
    tasks = 1 + df.count() // TASK_ROWS
    spread = df.repartition(tasks) if tasks > 1 else df
    filled = _with_inputs(spread.withColumn("held_out", held_out))
    inputs = VectorAssembler(inputCols=[_PREFIX + c for c in INPUTS], outputCol="_features").transform(filled)
    # Stored once: the forest reads its rows several times.
    ready = inputs.select(*df.columns, "held_out", "_features").checkpoint()
    training = ready.where(~F.col("held_out") & F.col(LABEL).isin(0, 1))
    low, high = training.agg(F.min(LABEL), F.max(LABEL)).first()
    if low == high:
        return df.select("*", held_out.alias("held_out"), F.lit(float(high or 0)).alias("default_probability"))
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="_features", probabilityCol="_shares", rawPredictionCol="_votes", predictionCol="_class",
        numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=seed,
    )
    scored = forest.fit(training).transform(ready)
    return scored.select(*df.columns, "held_out", vector_to_array("_shares")[1].alias("default_probability"))


def area_under_roc(scored: DataFrame) -> float | None:
    """How well the probabilities rank the labelled rows held out; null unless both labels occur there."""
    judged = scored.where(F.col("held_out") & F.col(LABEL).isin(0, 1)).select(F.col(LABEL).cast("double").alias("label"), "default_probability")
    low, high = judged.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label").evaluate(judged)
