"""Event time handling.

The store exports times as UTC wall-clock text, ``yyyy-MM-dd HH:mm:ss UTC``. Such text is parsed
into TIMESTAMP_NTZ: a zone-free value, so the calendar day and hour of an event are the same in
every session time zone, daylight-saving gaps included. Anything else (NULL, empty text, ISO
``T``/``Z`` forms, a missing or padded suffix, impossible dates such as day 32, epoch digits,
junk) parses to NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The one accepted layout: four-digit year, two-digit fields, one space, then the UTC suffix.
EXACT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
EXACT_TIME_LENGTH = 23

_EPOCH_NTZ = "1970-01-01 00:00:00"


def parse_event_time(text: Column | str) -> Column:
    """Parse exported time text to TIMESTAMP_NTZ, or NULL when it is not exactly the format.

    The length check rules out a trailing line break that ``$`` would let through; the
    ``try_cast`` rejects impossible moments (month 13, day 32, hour 24) without raising under
    ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    well_formed = (F.length(c) == EXACT_TIME_LENGTH) & c.rlike(EXACT_TIME_PATTERN)
    return F.when(well_formed, F.substring(c, 1, 19).try_cast(T.TimestampNTZType()))


def event_timestamp(df: DataFrame, column: str = "event_time") -> Column:
    """The event time of ``df`` as a UTC wall-clock TIMESTAMP_NTZ, whatever its stored type.

    Text is parsed with :func:`parse_event_time`; TIMESTAMP_NTZ is used as is; a zoned TIMESTAMP
    is re-expressed as its UTC wall clock from the epoch offset, independent of the session zone.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return parse_event_time(c)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        epoch = F.lit(_EPOCH_NTZ).cast(T.TimestampNTZType())
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
    raise TypeError(f"column {column!r} has unsupported type {dtype.simpleString()}")


def day_label(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a TIMESTAMP_NTZ's calendar day (NULL stays NULL).

    Casting to DATE and then to STRING avoids ``date_format``, which consults the session zone.
    """
    return F.to_date(ts).cast(T.StringType())


def hour_of_day(ts: Column) -> Column:
    """Hour 0..23 of a TIMESTAMP_NTZ."""
    return F.hour(ts)


def iso_weekday(ts: Column) -> Column:
    """ISO day of week of a TIMESTAMP_NTZ: 1 = Monday .. 7 = Sunday."""
    return F.weekday(F.to_date(ts)) + F.lit(1)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def utc_instant(ts: Column) -> Column:
    """The instant (zoned TIMESTAMP) of a UTC wall-clock TIMESTAMP_NTZ, independent of the
    session time zone; event-time watermarks need this type."""
    epoch = F.lit(_EPOCH_NTZ).cast(T.TimestampNTZType())
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))
