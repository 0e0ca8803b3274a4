"""Jobs over the operational tables: trigger events, load attempts, object listing.

They restate the scheduler's queue, the lock and the poller as table
queries: which hours were triggered, loaded, are pending, failed or were
loaded twice, and what the landing area holds. The ``*_SQL`` constants state
the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions import hours as H
from hourloom.operators import landing, loads, reconcile, schedule
from hourloom.plans import sql_text as S
from hourloom.sources.tables import (
    APPLICANT_ROWS,
    INGEST_RUNS,
    LANDING_FILES,
    LOAN_APPLICANTS,
    SCHEDULE_EVENTS,
    read_table,
)

# The span of hours the landing area is expected to cover.
SPAN_START = "2024030100"
SPAN_END = "2024043023"
LANDING_ROOT = "landing"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def hour_key(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger times turned into UTC hour keys naming the hour to load."""
    events = _t(spark, folder, SCHEDULE_EVENTS)
    return events.select("event_id", H.hour_key("event_time", 0).alias("hour_key"))


HOUR_KEY_SQL = f"SELECT event_id, {S.hour_key_of('event_time')} AS hour_key FROM schedule_events"


def hour_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attempted hour keys, validated and split into folder values."""
    keys = _t(spark, folder, INGEST_RUNS).select("hour_key").distinct()
    p = H.hour_parts("hour_key")
    return keys.select(
        "hour_key",
        H.key_is_valid("hour_key").alias("valid"),
        p["yyyy"].alias("yyyy"),
        p["mm"].alias("mm"),
        p["dd"].alias("dd"),
        p["hh"].alias("hh"),
    )


HOUR_PARTS_SQL = (
    f"SELECT hour_key, {S.key_valid('hour_key')} AS valid, "
    + ", ".join(
        f"CASE WHEN {S.key_valid('hour_key')} THEN substr(hour_key, {a}, {b}) END AS {n}"
        for n, a, b in (("yyyy", 1, 4), ("mm", 5, 2), ("dd", 7, 2), ("hh", 9, 2))
    )
    + " FROM (SELECT DISTINCT hour_key FROM ingest_runs)"
)


def partition_path(spark: SparkSession, folder: str) -> DataFrame:
    """Landing folder path of every valid attempted hour key."""
    keys = _t(spark, folder, INGEST_RUNS).select("hour_key").distinct()
    return keys.select(
        "hour_key", H.partition_path(LANDING_ROOT, "hour_key").alias("path")
    ).where(F.col("path").isNotNull())


PARTITION_PATH_SQL = (
    "SELECT hour_key, 'landing/yyyy=' || substr(hour_key, 1, 4) || '/mm=' || substr(hour_key, 5, 2) "
    "|| '/dd=' || substr(hour_key, 7, 2) || '/hh=' || substr(hour_key, 9, 2) || '/' AS path "
    f"FROM (SELECT DISTINCT hour_key FROM ingest_runs) WHERE {S.key_valid('hour_key')}"
)


def _queued(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.queued_hours(_t(spark, folder, SCHEDULE_EVENTS))


def hour_marker_queue(spark: SparkSession, folder: str) -> DataFrame:
    """One queue marker per triggered hour, with its events and first delivery."""
    return schedule.hour_marker_queue(_t(spark, folder, SCHEDULE_EVENTS))


HOUR_MARKER_QUEUE_SQL = (
    f"SELECT {S.hour_key_of('event_time')} AS hour_key, count(*)::BIGINT AS events, "
    f"min(delivered_at) AS first_delivered_at FROM schedule_events "
    f"WHERE {S.hour_key_of('event_time')} IS NOT NULL GROUP BY 1"
)

_LOADED_SQL = "SELECT DISTINCT hour_key FROM ingest_runs WHERE status = 'SUCCEEDED'"
_PENDING_SQL = f"SELECT hour_key FROM ({S.queued()}) WHERE hour_key NOT IN ({_LOADED_SQL})"


def pending_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Queued hours without a successful load attempt."""
    return schedule.pending_hours(_queued(spark, folder), _t(spark, folder, INGEST_RUNS))


PENDING_HOURS_SQL = _PENDING_SQL


def oldest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """The five oldest pending hours, numbered from 1."""
    return schedule.oldest_pending(pending_hours(spark, folder), 5)


OLDEST_PENDING_SQL = (
    "SELECT hour_key, row_number() OVER (ORDER BY hour_key)::INTEGER AS position "
    f"FROM ({_PENDING_SQL}) ORDER BY hour_key LIMIT 5"
)


def next_hour_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """The oldest queued hour neither loaded nor being loaded, if any."""
    return schedule.next_hour_to_load(_queued(spark, folder), _t(spark, folder, INGEST_RUNS))


NEXT_HOUR_TO_LOAD_SQL = (
    f"SELECT min(hour_key) AS hour_key FROM ({S.queued()}) WHERE hour_key NOT IN ("
    "SELECT hour_key FROM ingest_runs WHERE status IN ('SUCCEEDED', 'RUNNING')) "
    "HAVING min(hour_key) IS NOT NULL"
)


def missed_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the span for which no trigger arrived."""
    span = schedule.hour_span(spark, SPAN_START, SPAN_END)
    return schedule.missed_triggers(span, _queued(spark, folder))


MISSED_TRIGGERS_SQL = (
    f"SELECT hour_key, hour_start FROM ({S.span(SPAN_START, SPAN_END)}) "
    f"WHERE hour_key NOT IN ({S.queued()})"
)


def unqueued_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with landed rows that no trigger queued."""
    return schedule.unqueued_hours(_t(spark, folder, APPLICANT_ROWS), _queued(spark, folder))


UNQUEUED_HOURS_SQL = (
    "SELECT yyyy || mm || dd || hh AS hour_key, count(*)::BIGINT AS rows FROM applicant_rows "
    f"WHERE yyyy || mm || dd || hh NOT IN ({S.queued()}) GROUP BY 1"
)


def run_status_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: attempts, final outcome, first start, last end and busy time."""
    return schedule.run_status_by_hour(_t(spark, folder, INGEST_RUNS))


RUN_STATUS_BY_HOUR_SQL = """
SELECT hour_key, count(*)::BIGINT AS attempts,
  arg_max(status, (attempt, started_at, run_id)) AS final_status,
  bool_or(status = 'SUCCEEDED') AS succeeded,
  min(started_at) AS first_started_at, max(ended_at) AS last_ended_at,
  coalesce(sum(CASE WHEN ended_at IS NOT NULL AND started_at IS NOT NULL
    THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END), 0)::DOUBLE AS busy_seconds
FROM ingest_runs GROUP BY hour_key
"""


def failed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose attempts all failed, with the last status and error."""
    return schedule.failed_hours(_t(spark, folder, INGEST_RUNS))


FAILED_HOURS_SQL = """
SELECT hour_key, count(*)::BIGINT AS attempts,
  arg_max({'s': status, 'e': error_message}, (attempt, started_at, run_id)).s AS last_status,
  arg_max({'s': status, 'e': error_message}, (attempt, started_at, run_id)).e AS last_error
FROM ingest_runs GROUP BY hour_key
HAVING NOT bool_or(status IN ('SUCCEEDED', 'RUNNING'))
"""


def hours_loaded_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Hours appended by more than one successful load."""
    return schedule.hours_loaded_twice(_t(spark, folder, INGEST_RUNS))


HOURS_LOADED_TWICE_SQL = """
SELECT hour_key, count(*)::BIGINT AS successes, min(started_at) AS first_success_at,
  max(started_at) AS last_success_at
FROM ingest_runs WHERE status = 'SUCCEEDED' GROUP BY hour_key HAVING count(*) >= 2
"""


def hourly_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per one-hour slot of the span, empty slots included."""
    span = schedule.hour_span(spark, SPAN_START, SPAN_END)
    return schedule.hourly_slots(_t(spark, folder, APPLICANT_ROWS), span)


HOURLY_SLOTS_SQL = f"""
WITH c AS (SELECT yyyy || mm || dd || hh AS hour_key, count(*) AS rows FROM applicant_rows
           GROUP BY 1 HAVING {S.key_valid('yyyy || mm || dd || hh')}),
k AS (SELECT hour_key FROM ({S.span(SPAN_START, SPAN_END)}) UNION SELECT hour_key FROM c)
SELECT {S.key_start('k.hour_key')} AS hour_start, k.hour_key, coalesce(c.rows, 0)::BIGINT AS rows
FROM k LEFT JOIN c USING (hour_key)
"""


def hour_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of the span classed as ready, empty or missing."""
    span = schedule.hour_span(spark, SPAN_START, SPAN_END)
    return schedule.hour_status(
        _t(spark, folder, APPLICANT_ROWS), _t(spark, folder, LANDING_FILES), span, LANDING_ROOT
    )


HOUR_STATUS_SQL = f"""
WITH c AS (SELECT yyyy || mm || dd || hh AS hour_key, count(*) AS rows FROM applicant_rows GROUP BY 1),
k AS (SELECT hour_key FROM ({S.span(SPAN_START, SPAN_END)}) UNION SELECT hour_key FROM c)
SELECT k.hour_key, coalesce(c.rows, 0)::BIGINT AS rows,
  CASE WHEN coalesce(c.rows, 0) > 0 THEN 'ready'
       WHEN EXISTS (SELECT 1 FROM landing_files f WHERE starts_with(f.path,
         'landing/yyyy=' || substr(k.hour_key, 1, 4) || '/mm=' || substr(k.hour_key, 5, 2) || '/dd='
         || substr(k.hour_key, 7, 2) || '/hh=' || substr(k.hour_key, 9, 2) || '/')
         AND length(f.path) > 36) THEN 'empty'
       ELSE 'missing' END AS status
FROM k LEFT JOIN c USING (hour_key)
"""


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Landed objects other than folder placeholders, with name, hour and size."""
    return landing.file_inventory(_t(spark, folder, LANDING_FILES), LANDING_ROOT)


FILE_INVENTORY_SQL = (
    "SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name, "
    f"{S.path_key('path')} AS hour_key, size_bytes, landed_at FROM landing_files "
    "WHERE NOT suffix(path, '/')"
)


def stray_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that are not loadable data files, with the reason."""
    return landing.stray_objects(_t(spark, folder, LANDING_FILES), LANDING_ROOT)


STRAY_OBJECTS_SQL = f"""
SELECT path, size_bytes, CASE WHEN suffix(path, '/') THEN 'folder'
  WHEN {S.path_key('path')} IS NULL THEN 'bad_folder'
  WHEN NOT suffix(path, '.csv') THEN 'not_csv' END AS reason
FROM landing_files
WHERE suffix(path, '/') OR {S.path_key('path')} IS NULL OR NOT suffix(path, '.csv')
"""


def header_only_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files that hold a header and no rows."""
    return landing.header_only_files(
        _t(spark, folder, LANDING_FILES), _t(spark, folder, APPLICANT_ROWS), LANDING_ROOT
    )


HEADER_ONLY_FILES_SQL = (
    f"SELECT path, hour_key, size_bytes, landed_at FROM ({S.data_files()}) "
    "WHERE path NOT IN (SELECT source_file FROM applicant_rows)"
)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Content landed more than once under different names."""
    return landing.redelivered_files(
        _t(spark, folder, LANDING_FILES), _t(spark, folder, APPLICANT_ROWS), LANDING_ROOT
    )


REDELIVERED_FILES_SQL = f"""
WITH d AS ({S.data_files()}),
g AS (SELECT etag, count(*) AS copies, arg_min(path, (landed_at, path)) AS first_path,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM d GROUP BY etag HAVING count(*) >= 2),
r AS (SELECT source_file, count(*) AS rows FROM applicant_rows GROUP BY 1)
SELECT g.etag, g.copies::BIGINT AS copies, g.first_path, g.first_landed_at, g.last_landed_at,
  coalesce(r.rows, 0)::BIGINT AS rows_per_copy
FROM g LEFT JOIN r ON r.source_file = g.first_path
"""


def late_files_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Data files that landed after their hour's last successful load started."""
    return landing.late_files_after_load(
        _t(spark, folder, LANDING_FILES),
        _t(spark, folder, APPLICANT_ROWS),
        _t(spark, folder, INGEST_RUNS),
        LANDING_ROOT,
    )


LATE_FILES_AFTER_LOAD_SQL = f"""
WITH d AS ({S.data_files()}),
l AS (SELECT hour_key, max(started_at) AS loaded_at FROM ingest_runs WHERE status = 'SUCCEEDED' GROUP BY 1),
r AS (SELECT source_file, count(*) AS rows FROM applicant_rows GROUP BY 1)
SELECT d.path, d.hour_key, d.landed_at, l.loaded_at, coalesce(r.rows, 0)::BIGINT AS rows
FROM d JOIN l USING (hour_key) LEFT JOIN r ON r.source_file = d.path
WHERE d.landed_at > l.loaded_at
"""


def loads_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The first load that picked up each landed data file, and how many did."""
    return loads.loads_by_file(_t(spark, folder, LANDING_FILES), _t(spark, folder, INGEST_RUNS), LANDING_ROOT)


LOADS_BY_FILE_SQL = f"""
WITH d AS ({S.data_files()}),
p AS (SELECT d.path, r.run_id, r.started_at,
  row_number() OVER (PARTITION BY d.path ORDER BY r.started_at, r.run_id) AS place, count(*) OVER (PARTITION BY d.path) AS loads
  FROM d JOIN ingest_runs r ON r.hour_key = d.hour_key AND r.status = 'SUCCEEDED' AND d.landed_at < r.started_at)
SELECT d.path, d.hour_key, d.landed_at, coalesce(p.loads, 0)::BIGINT AS loads, p.run_id AS first_run_id,
  p.started_at AS first_started_at, (epoch_us(p.started_at) - epoch_us(d.landed_at)) / 1e6 AS wait_seconds
FROM d LEFT JOIN p ON p.path = d.path AND p.place = 1
"""


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total landed rows against total rows in the typed target table."""
    return reconcile.reconcile_counts(
        _t(spark, folder, APPLICANT_ROWS), _t(spark, folder, LOAN_APPLICANTS)
    )


RECONCILE_COUNTS_SQL = """
SELECT s::BIGINT AS source_rows, t::BIGINT AS target_rows, (s - t)::BIGINT AS difference, s = t AS matches
FROM (SELECT (SELECT count(*) FROM applicant_rows) AS s, (SELECT count(*) FROM loan_applicants) AS t)
"""


def reconcile_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, landed rows against the rows the recorded loads wrote."""
    return reconcile.reconcile_counts_by_hour(
        _t(spark, folder, APPLICANT_ROWS),
        _t(spark, folder, LANDING_FILES),
        _t(spark, folder, INGEST_RUNS),
    )


RECONCILE_COUNTS_BY_HOUR_SQL = """
WITH s AS (SELECT yyyy || mm || dd || hh AS hour_key, count(*) AS source_rows FROM applicant_rows GROUP BY 1),
pf AS (SELECT yyyy || mm || dd || hh AS hour_key, source_file, count(*) AS n FROM applicant_rows GROUP BY 1, 2),
ok AS (SELECT hour_key, started_at FROM ingest_runs WHERE status = 'SUCCEEDED'),
t AS (SELECT ok.hour_key, sum(CASE WHEN f.landed_at < ok.started_at THEN pf.n ELSE 0 END) AS target_rows
      FROM ok LEFT JOIN pf ON pf.hour_key = ok.hour_key LEFT JOIN landing_files f ON f.path = pf.source_file
      GROUP BY 1)
SELECT hour_key, coalesce(source_rows, 0)::BIGINT AS source_rows, coalesce(target_rows, 0)::BIGINT AS target_rows,
  (coalesce(source_rows, 0) - coalesce(target_rows, 0))::BIGINT AS difference,
  coalesce(source_rows, 0) = coalesce(target_rows, 0) AS matches
FROM s FULL OUTER JOIN t USING (hour_key)
"""


def load_latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per queued hour, the delay from its trigger to its first load and its last file."""
    return schedule.load_latency(
        _t(spark, folder, SCHEDULE_EVENTS),
        _t(spark, folder, INGEST_RUNS),
        _t(spark, folder, LANDING_FILES),
        LANDING_ROOT,
    )


LOAD_LATENCY_BY_HOUR_SQL = f"""
WITH t AS (SELECT {S.hour_key_of('event_time')} AS hour_key, min(delivered_at) AS triggered_at
  FROM schedule_events GROUP BY 1),
l AS (SELECT hour_key, min(ended_at) AS first_loaded_at FROM ingest_runs WHERE status = 'SUCCEEDED' GROUP BY 1),
d AS (SELECT hour_key, max(landed_at) AS last_landed_at FROM ({S.data_files()}) GROUP BY 1)
SELECT hour_key, triggered_at, first_loaded_at, last_landed_at,
  (epoch_us(first_loaded_at) - epoch_us(triggered_at)) / 1e6 AS load_delay_seconds,
  (epoch_us(last_landed_at) - epoch_us(triggered_at)) / 1e6 AS landing_delay_seconds
FROM t LEFT JOIN l USING (hour_key) LEFT JOIN d USING (hour_key) WHERE hour_key IS NOT NULL
"""
