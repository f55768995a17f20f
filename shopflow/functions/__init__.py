"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from shopflow.functions.event_time import (
    day_label,
    event_timestamp,
    hour_of_day,
    iso_weekday,
    parse_event_time,
    seconds_between,
    utc_instant,
)

__all__ = [
    "day_label",
    "event_timestamp",
    "hour_of_day",
    "iso_weekday",
    "parse_event_time",
    "seconds_between",
    "utc_instant",
]
