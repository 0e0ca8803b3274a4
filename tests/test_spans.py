import random

from hourloom.operators.spans import calendar_spans, span_quantiles
from hourloom.plans.summaries import read_summaries, renew_summaries
from hourloom.schema import ATTRIBUTES, HOUR_PARTS
from hourloom.session import fresh_dir

SCHEMA = ", ".join(f"{c} string" for c in (*ATTRIBUTES, *HOUR_PARTS))


def landed(rng, hours, rows):
    """Made-up landed rows: one column with many values, one with few, one without any number."""
    for month, day, hour in hours:
        for _ in range(rows):
            values = [None] * len(ATTRIBUTES)
            values[1] = rng.choice([f" {rng.gauss(day, 5):.6f} ", f"{rng.expovariate(0.01):.3e}", "NA", "1,5", "1e999"])
            values[2] = str(rng.choice([0, 30, 30, 96]))
            values[3] = "n/a"
            yield (*values, "2024", f"{month:02}", f"{day:02}", f"{hour:02}")


def number(text):
    return float(text) if text and text not in ("NA", "1,5", "1e999", "n/a") else None


def test_spans_from_stored_hours_with_late_files(spark):
    rng = random.Random(4)
    hours = [(m, d, h) for m in (3, 4) for d in (1, 2) for h in range(6)]
    first = list(landed(rng, hours[:-1], 400))
    late = list(landed(rng, [hours[2], hours[-1]], 900))
    path = fresh_dir(spark, "spans")
    assert renew_summaries(spark.createDataFrame(first, SCHEMA), path).count() == len(hours) - 1
    before = {r["path"] for r in read_summaries(spark, path).selectExpr("_metadata.file_path AS path").distinct().collect()}
    rows = spark.createDataFrame(first + late, SCHEMA)
    renewed = {tuple(r) for r in renew_summaries(rows, path).collect()}
    assert renewed == {("2024", "03", "01", "02"), ("2024", "04", "02", "05")}
    after = {r["path"] for r in read_summaries(spark, path).selectExpr("_metadata.file_path AS path").distinct().collect()}
    assert len(before - after) == 1 and len(after - before) == 2
    assert renew_summaries(rows, path).count() == 0

    found = {(r["span"], r["column_name"]): r for r in span_quantiles(read_summaries(spark, path), calendar_spans()).collect()}
    values = {}
    for row in first + late:
        y, m, d, _ = row[-4:]
        for c, text in zip(ATTRIBUTES, row, strict=False):
            if (v := number(text)) is not None:
                for span in (f"{y}-{m}-{d}", f"{y}-{m}", "all"):
                    values.setdefault((span, c), []).append(v)
    assert set(found) == set(values) and len(values) == 14
    for key, known in values.items():
        r = found[key]
        assert (r["value_count"], r["minimum"], r["maximum"]) == (len(known), min(known), max(known))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert r[name] in known
            assert sum(v < r[name] for v in known) <= (q + 0.01) * len(known)
            assert sum(v <= r[name] for v in known) >= (q - 0.01) * len(known)
