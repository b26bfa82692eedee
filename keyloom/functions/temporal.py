"""Time conversions for documents: millisecond text and multi-format parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text form of dates and timestamps in a document.
MILLIS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"

# The four readings a date field accepts, tried in this order: millisecond text,
# second text, date only, then signed epoch milliseconds.
DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z", "yyyy-MM-dd HH:mm:ss.SSS"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
)
EPOCH_MILLIS_PATTERN = r"^[+-]?\d+\z"
# ISO 8601 date-time with 'T', optional fraction and a 'Z' or an offset in hours or
# hours and minutes. All patterns end at the very end: '$' would let a line break pass.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)\z"

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999


def is_temporal(dtype: T.DataType) -> bool:
    """True for date, timestamp and timestamp-without-zone types."""
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def format_millis(c: Column, null_as_epoch: bool = True) -> Column:
    """UTC text ``yyyy-MM-dd HH:mm:ss.SSS`` of a date or timestamp, truncated to
    milliseconds. A NULL becomes the epoch unless ``null_as_epoch`` is False."""
    ts = c.cast("timestamp")
    if null_as_epoch:
        ts = F.coalesce(ts, F.timestamp_millis(F.lit(0)))
    return F.date_format(ts, MILLIS_TEXT)


def _in_range(ts: Column) -> Column:
    return F.when(
        (ts >= F.lit("0001-01-01 00:00:00").cast("timestamp"))
        & (ts < F.lit("10000-01-01 00:00:00").cast("timestamp")),
        ts,
    )


def parse_multi_format(c: Column, iso: bool = False) -> Column:
    """Read a string as a UTC timestamp by the first of the accepted formats that
    fits the whole string; NULL when none fits, the date is impossible or the
    year falls outside 1..9999. With ``iso`` an ISO 8601 date-time with zone is
    accepted after the four formats. White space is not trimmed."""
    s = c.cast("string")
    readings = [
        F.when(s.rlike(pattern), F.try_to_timestamp(s, F.lit(fmt))) for pattern, fmt in DATE_FORMATS
    ]
    millis = F.when(s.rlike(EPOCH_MILLIS_PATTERN), s.try_cast("long"))
    readings.append(
        F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))
    )
    if iso:
        readings.append(F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp")))
    return _in_range(F.coalesce(*readings))
