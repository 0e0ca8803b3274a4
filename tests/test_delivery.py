"""Delivered lines and the columns whose values do not convert."""

from pyspark.sql import types as T

from hourloom.operators.delivery import delivered_lines


def test_failing_columns_are_named_by_compiled_steps(spark):
    types = {"a": T.IntegerType(), "b": T.FloatType()}
    rows = spark.createDataFrame([("f", 1, "x", "1,5"), ("f", 2, "7", "y"), ("f", 3, None, "NA"), ("f", 4, "1.5", "2")], "source_file string, row_no long, a string, b string")
    listing = spark.createDataFrame([], "path string, etag string, landed_at timestamp")
    lines = delivered_lines(rows, listing, types)
    assert {r.row_no: r.failing for r in lines.collect()} == {1: ["a", "b"], 2: ["b"], 3: [], 4: []}
    # A filter over the array would leave all conversions inside it to the interpreter.
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(array(" not in plan
