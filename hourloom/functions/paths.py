"""Classify object paths of the landing area.

A loadable data file lies directly in an hour folder
``<root>/yyyy=YYYY/mm=MM/dd=DD/hh=HH/`` whose zero-padded digits name a valid
hour, and its name ends in ``.csv`` (case-sensitive). Everything else is a
stray object: folder placeholders, temporary or manifest files and files in
badly named folders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.hours import key_is_valid

DEFAULT_ROOT = "landing"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_pattern(root: str = DEFAULT_ROOT) -> str:
    """Regex of a path directly inside an hour folder, capturing the digits."""
    return (
        r"^\Q" + root.rstrip("/") + r"\E"
        r"/yyyy=([0-9]{4})/mm=([0-9]{2})/dd=([0-9]{2})/hh=([0-9]{2})/([^/]+)\z"
    )


def file_name(path: Column | str) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def path_hour_key(path: Column | str, root: str = DEFAULT_ROOT) -> Column:
    """Hour key of an object lying directly in a valid hour folder, else null.

    One ``regexp_replace`` pulls the four digit groups together, so the regex
    runs a fixed, small number of times per row.
    """
    path = _col(path)
    pattern = folder_pattern(root)
    key = F.when(path.rlike(pattern), F.regexp_replace(path, pattern, "$1$2$3$4"))
    return F.when(key_is_valid(key), key)


def is_placeholder(path: Column | str) -> Column:
    """True for folder placeholders: keys ending in ``/``."""
    return _col(path).endswith("/")


def is_csv_name(path: Column | str) -> Column:
    """True when the base name ends in ``.csv``, compared case-sensitively."""
    return file_name(path).endswith(".csv")


def is_data_file(path: Column | str, root: str = DEFAULT_ROOT) -> Column:
    """True for loadable CSV files directly in a valid hour folder."""
    return F.coalesce(
        path_hour_key(path, root).isNotNull() & is_csv_name(path), F.lit(False)
    )


def stray_reason(path: Column | str, root: str = DEFAULT_ROOT) -> Column:
    """Why an object is not a data file: folder, bad_folder or not_csv; else null."""
    path = _col(path)
    return (
        F.when(is_placeholder(path), F.lit("folder"))
        .when(path_hour_key(path, root).isNull(), F.lit("bad_folder"))
        .when(~is_csv_name(path), F.lit("not_csv"))
    )


def hour_folder_key(path: Column | str, root: str = DEFAULT_ROOT) -> Column:
    """Hour key of the hour folder an object lies under, at any depth.

    Null for the folder placeholder itself and for objects outside hour
    folders. Used to tell hours with no objects from hours whose files hold
    no rows.
    """
    path = _col(path)
    pattern = (
        r"^\Q" + root.rstrip("/") + r"\E"
        r"/yyyy=([0-9]{4})/mm=([0-9]{2})/dd=([0-9]{2})/hh=([0-9]{2})/[\s\S]+\z"
    )
    return F.when(path.rlike(pattern), F.regexp_replace(path, pattern, "$1$2$3$4"))
