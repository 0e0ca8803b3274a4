from hourloom.operators.drift import vendor_drift
from hourloom.schema import ATTRIBUTES


def test_texts_are_converted_once(spark):
    # Made-up values: only " 5 ", "7" and "1e2" are finite numbers.
    texts = [("04", " 5 "), ("04", "1e999"), ("04", "NaN"), ("11", "7"), ("11", "1e2"), ("11", "x")]
    names = ["source_file", "yyyy", "mm", "dd", "hh", *ATTRIBUTES]
    rows = spark.createDataFrame([("a.csv", "2024", "03", day, "00", *[text] * len(ATTRIBUTES)) for day, text in texts], names)
    found = vendor_drift(rows, spark.createDataFrame([("a.csv", "v")], "path string, vendor string"))
    assert {(r["value_count"], r["previous_count"], r["distance"]) for r in found.collect()} == {(2, 1, 1.0)}
    assert found.count() == len(ATTRIBUTES)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2
