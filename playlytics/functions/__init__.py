"""Column expressions shared by the jobs; all are built-in Spark functions."""

from playlytics.functions.time import (
    epoch_time, epoch_date, iso_time, utc_date, utc_hour, arrival_hour)
from playlytics.functions.text import normalize_device, strip_unicode_ws, strip_ws, completion_flag
from playlytics.functions.records import (
    parse_object, record_keys, is_one_object, stripped_data)

__all__ = [
    "epoch_time", "epoch_date", "iso_time", "utc_date", "utc_hour", "arrival_hour",
    "normalize_device", "strip_unicode_ws", "strip_ws", "completion_flag", "parse_object",
    "record_keys", "is_one_object", "stripped_data",
]
