"""Hour keys: parsing trigger times, validating ``YYYYMMDDHH`` keys, folders.

An hour is identified by the text key ``YYYYMMDDHH`` in UTC. Keys compare as
text in time order, so they double as sort and join keys. All arithmetic is on
epoch seconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T' or space, time to the second, optional fraction,
# then 'Z', an offset +hh:mm / -hh:mm, or nothing (read as UTC).
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"
)
HOUR_KEY_PATTERN = r"^[0-9]{10}\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_epoch(y, mo, d, h, mi, s) -> Column:
    """Epoch seconds of a UTC calendar time; null when it names no real time."""
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return F.unix_seconds(ts)


def parse_iso_epoch(text: Column | str) -> Column:
    """Epoch seconds of an ISO-8601 instant given as text, or null.

    A missing zone means UTC. The fraction of a second is ignored since it
    never moves an instant across an hour boundary.
    """
    text = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT_PATTERN, i)

    matched = text.rlike(ISO_INSTANT_PATTERN)
    y, mo, d = part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int")
    h, mi, s = part(4).try_cast("int"), part(5).try_cast("int"), part(6).try_cast("int")
    sign = F.when(part(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    oh, om = part(10), part(11)
    offset = F.when(
        oh != "", sign * (oh.try_cast("int") * 3600 + om.try_cast("int") * 60)
    ).otherwise(F.lit(0))
    offset_ok = (oh == "") | ((oh.try_cast("int") <= 23) & (om.try_cast("int") <= 59))
    time_ok = (h <= 23) & (mi <= 59) & (s <= 59)
    epoch = _utc_epoch(y, mo, d, h, mi, s) - offset
    return F.when(matched & time_ok & offset_ok, epoch)


def epoch_hour_key(epoch: Column | str) -> Column:
    """``YYYYMMDDHH`` of the UTC hour holding an epoch second."""
    e = _col(epoch).cast("long")
    day = F.floor(e / SECONDS_PER_DAY).try_cast("int")
    hour = F.floor(F.pmod(e, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).try_cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyyMMdd"),
        F.lpad(hour.cast("string"), 2, "0"),
    )


def hour_key(ts: Column | str, lag_hours: int = 0) -> Column:
    """UTC hour key of a timestamp or an ISO-8601 text, moved back ``lag_hours``.

    Lag 0 names the instant's own hour; lag 1 names the hour before, which is
    what a job that loads the previous hour needs. Null or unparsable input
    gives null.
    """
    return epoch_hour_key(
        parse_iso_epoch(ts) - F.lit(lag_hours * SECONDS_PER_HOUR)
    )


def timestamp_hour_key(ts: Column | str, lag_hours: int = 0) -> Column:
    """UTC hour key of a timestamp column, moved back ``lag_hours``."""
    return epoch_hour_key(
        F.unix_seconds(_col(ts)) - F.lit(lag_hours * SECONDS_PER_HOUR)
    )


def key_is_valid(key: Column | str) -> Column:
    """True for exactly ten ASCII digits naming a real date and an hour 00-23.

    The key is referenced twice only (a digit test and one strict parse), so
    the check stays cheap even when ``key`` is itself an expression.
    """
    key = _col(key)
    parsed = F.try_to_timestamp(key, F.lit("yyyyMMddHH"))
    return F.coalesce(key.rlike(HOUR_KEY_PATTERN) & parsed.isNotNull(), F.lit(False))


def hour_start(key: Column | str) -> Column:
    """The UTC instant at which a valid hour key begins, or null."""
    key = _col(key)
    digits = key.rlike(HOUR_KEY_PATTERN)
    ts = F.try_make_timestamp(
        F.substring(key, 1, 4).try_cast("int"),
        F.substring(key, 5, 2).try_cast("int"),
        F.substring(key, 7, 2).try_cast("int"),
        F.substring(key, 9, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(digits & (F.substring(key, 9, 2).try_cast("int") <= 23), ts)


def hour_parts(key: Column | str) -> dict[str, Column]:
    """The folder values ``yyyy``, ``mm``, ``dd`` and ``hh`` of a valid key.

    Invalid keys give nulls. The values keep the zero padding of the key.
    """
    key = _col(key)
    ok = key_is_valid(key)
    return {
        "yyyy": F.when(ok, F.substring(key, 1, 4)),
        "mm": F.when(ok, F.substring(key, 5, 2)),
        "dd": F.when(ok, F.substring(key, 7, 2)),
        "hh": F.when(ok, F.substring(key, 9, 2)),
    }


def key_of_parts(yyyy="yyyy", mm="mm", dd="dd", hh="hh") -> Column:
    """The hour key ``yyyy||mm||dd||hh`` of a row's folder values."""
    return F.concat(_col(yyyy), _col(mm), _col(dd), _col(hh))


def partition_path(root: str, key: Column | str) -> Column:
    """Folder of an hour: ``root/yyyy=YYYY/mm=MM/dd=DD/hh=HH/``, null if invalid."""
    p = hour_parts(key)
    return F.when(
        key_is_valid(key),
        F.concat(
            F.lit(root.rstrip("/") + "/yyyy="), p["yyyy"],
            F.lit("/mm="), p["mm"],
            F.lit("/dd="), p["dd"],
            F.lit("/hh="), p["hh"],
            F.lit("/"),
        ),
    )


def key_epoch(key: str) -> int:
    """Epoch seconds at which a literal hour key begins; raises if malformed."""
    from datetime import datetime, timezone

    if len(key) != 10 or not key.isascii() or not key.isdigit():
        raise ValueError(f"malformed hour key {key!r}: expected YYYYMMDDHH")
    dt = datetime.strptime(key, "%Y%m%d%H").replace(tzinfo=timezone.utc)
    return int(dt.timestamp())
