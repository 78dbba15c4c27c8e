"""Column expressions shared by the operators (all JVM-side built-ins)."""

from jamtrail.functions.geometry import line_endpoints
from jamtrail.functions.json import as_double, as_long, is_blank, is_json_object
from jamtrail.functions.text import (base_name, folder_of, glob_to_regex, matches_any_glob,
                                     missing_to_null, time_label)
from jamtrail.functions.time import epoch_seconds, hour_of, parse_snapshot_time, seconds_between

__all__ = [
    "as_double", "as_long", "hour_of", "base_name", "epoch_seconds", "folder_of", "glob_to_regex",
    "is_blank", "is_json_object", "line_endpoints", "matches_any_glob", "missing_to_null",
    "parse_snapshot_time", "seconds_between", "time_label",
]
