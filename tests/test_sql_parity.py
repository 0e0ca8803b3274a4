"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from frames import duckdb_frame, rows_of_pandas, rows_of_spark, same_rows
from hourloom.plans import analysis, hours, raw

MODULES = (analysis, raw, hours)
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in sorted(dir(m))
    if name.endswith("_SQL") and not name.startswith("_")
]
SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, module, job):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = rows_of_spark(getattr(module, job)(spark, folder))
    expected = rows_of_pandas(duckdb_frame(folder, getattr(module, f"{job.upper()}_SQL")))
    ok, msg = same_rows(got, expected)
    assert ok, msg


def test_every_sql_has_a_job():
    assert len(CASES) >= 50
    for module, job in CASES:
        assert callable(getattr(module, job))
