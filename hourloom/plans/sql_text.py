"""DuckDB SQL fragments used to state the jobs' results as plain SQL.

The reference SQL beside each job reads the same Parquet tables registered as
views under their names; tests run it with DuckDB and compare.
"""

from __future__ import annotations

from hourloom.schema import ATTRIBUTES, FLOAT_ATTRIBUTES, TARGET_TYPES

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_RE = (
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
SQL_TYPES = {"tinyint": "TINYINT", "int": "INTEGER", "float": "FLOAT"}


def q(name: str) -> str:
    return '"' + name + '"'


def missing(c: str) -> str:
    return f"({q(c)} IS NULL OR {q(c)} = '' OR contains({q(c)}, 'NA'))"


def numeric_text(c: str) -> str:
    t = f"trim({q(c)}, ' ')"
    return (
        f"(CASE WHEN NOT {missing(c)} AND regexp_full_match({t}, '{DECIMAL_RE}') "
        f"THEN {t} END)"
    )


def to_target(c: str) -> str:
    kind = TARGET_TYPES[c].simpleString()
    t = numeric_text(c)
    if c in FLOAT_ATTRIBUTES:
        return (
            f"(CASE WHEN isfinite(TRY_CAST({t} AS FLOAT)) "
            f"THEN TRY_CAST({t} AS FLOAT) END)"
        )
    return f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 0) AS {SQL_TYPES[kind]})"


def fails(c: str) -> str:
    return f"(NOT {missing(c)} AND {to_target(c)} IS NULL)"


def typed_select() -> str:
    return ", ".join(f"{to_target(c)} AS {c}" for c in ATTRIBUTES)


def hour_key_of(text: str) -> str:
    """Hour key of an ISO-8601 text; a missing zone is read as UTC."""
    zoned = (
        f"(CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN {text} ELSE {text} || 'Z' END)"
    )
    ts = f"TRY_CAST(replace({zoned}, 'T', ' ') AS TIMESTAMPTZ)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{ISO_RE}') "
        f"AND CAST(substr({text}, 18, 2) AS INTEGER) <= 59 "
        f"THEN strftime(timezone('UTC', {ts}), '%Y%m%d%H') END)"
    )


def key_valid(key: str) -> str:
    return (
        f"(regexp_full_match({key}, '[0-9]{{10}}') AND "
        f"try_strptime({key}, '%Y%m%d%H') IS NOT NULL)"
    )


def key_start(key: str) -> str:
    """The UTC instant an hour key begins, as TIMESTAMPTZ."""
    return f"(try_strptime({key} || ' +00:00', '%Y%m%d%H %z'))"


def span(start: str, end: str) -> str:
    """Rows (hour_key, hour_start) for every hour of an inclusive span."""
    return (
        "SELECT strftime(timezone('UTC', t), '%Y%m%d%H') AS hour_key, t AS hour_start "
        f"FROM (SELECT unnest(generate_series(strptime('{start} +00:00', '%Y%m%d%H %z'), "
        f"strptime('{end} +00:00', '%Y%m%d%H %z'), INTERVAL 1 HOUR)) AS t)"
    )


def queued(start_lag: int = 0) -> str:
    return (
        f"SELECT DISTINCT {hour_key_of('event_time')} AS hour_key FROM schedule_events "
        f"WHERE {hour_key_of('event_time')} IS NOT NULL"
    )


DATA_FILE_RE = (
    r"landing/yyyy=([0-9]{4})/mm=([0-9]{2})/dd=([0-9]{2})/hh=([0-9]{2})/[^/]+"
)


def path_key(path: str) -> str:
    key = (
        f"(regexp_extract({path}, '^{DATA_FILE_RE}$', 1) || regexp_extract({path}, '^{DATA_FILE_RE}$', 2)"
        f" || regexp_extract({path}, '^{DATA_FILE_RE}$', 3) || regexp_extract({path}, '^{DATA_FILE_RE}$', 4))"
    )
    return f"(CASE WHEN regexp_full_match({path}, '{DATA_FILE_RE}') AND {key_valid(key)} THEN {key} END)"


def data_files() -> str:
    return (
        f"SELECT *, {path_key('path')} AS hour_key FROM landing_files "
        f"WHERE {path_key('path')} IS NOT NULL AND suffix(path, '.csv')"
    )
