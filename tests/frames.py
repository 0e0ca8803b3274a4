"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = (
    "applicant_rows",
    "landing_files",
    "loan_applicants",
    "schedule_events",
    "ingest_runs",
    "file_vendors",
)


def data_dir(scale: str) -> str:
    """Folder of one scale under ``TEST_DATA_DIR`` (which has no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')"
        )
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    if hasattr(v, "isoformat"):
        import datetime as dt

        if isinstance(v, dt.datetime):
            if v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            return v.astimezone(dt.timezone.utc).isoformat()
        # DuckDB hands dates over as timestamps at midnight.
        return dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, (str, bytes, list)) and pd.isna(x))) else x) for x in r))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive comparison with a tolerance for floats."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"width differs: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} vs {rb}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
