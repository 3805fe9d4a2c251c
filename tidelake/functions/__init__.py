"""Column expressions shared by the jobs. All run inside the JVM except ``nfc_form``."""

from .columns import (
    event_date,
    file_basename,
    hour_start,
    is_json_number_equal,
    is_json_object,
    is_top_level_csv,
    page_numbers,
    sync_stamp,
    utc_timestamp,
)
from .text import nfc_form

__all__ = [
    "event_date",
    "file_basename",
    "hour_start",
    "is_json_number_equal",
    "is_json_object",
    "is_top_level_csv",
    "nfc_form",
    "page_numbers",
    "sync_stamp",
    "utc_timestamp",
]
