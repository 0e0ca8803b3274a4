"""Column expressions: value cleaning and conversion, hour keys, landing paths."""

from hourloom.functions.hours import (
    epoch_hour_key,
    hour_key,
    hour_parts,
    hour_start,
    key_is_valid,
    key_of_parts,
    parse_iso_epoch,
    partition_path,
    timestamp_hour_key,
)
from hourloom.functions.paths import (
    file_name,
    hour_folder_key,
    is_data_file,
    path_hour_key,
    stray_reason,
)
from hourloom.functions.values import (
    conversion_fails,
    is_missing,
    marker_to_null,
    numeric_text,
    to_target,
)

__all__ = [
    "conversion_fails",
    "epoch_hour_key",
    "file_name",
    "hour_folder_key",
    "hour_key",
    "hour_parts",
    "hour_start",
    "is_data_file",
    "is_missing",
    "key_is_valid",
    "key_of_parts",
    "marker_to_null",
    "numeric_text",
    "parse_iso_epoch",
    "partition_path",
    "path_hour_key",
    "stray_reason",
    "timestamp_hour_key",
    "to_target",
]
