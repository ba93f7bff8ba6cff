"""Event-time expressions.

Every expression here is independent of the session time zone: dates and hours are
computed from epoch seconds, so a job gives the same UTC dates whatever zone it runs in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the years a timestamp
# may fall in. Milliseconds sent as seconds land far beyond the upper bound.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# ISO-8601 as the producers write it: date, 'T' or one space, hh:mm:ss, an optional
# fraction of up to six digits, then 'Z', +hh:mm / -hh:mm, or nothing (meaning UTC).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONED_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_time(c) -> Column:
    """Parse ISO-8601 text into a timestamp; any other text (or NULL) gives NULL.

    Text without a zone is read as UTC by appending 'Z', so the session zone never
    matters. Impossible dates or times (Feb 30, hour 25) give NULL via try_cast.
    """
    s = _col(c)
    zoned = F.when(s.rlike(ZONED_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def epoch_time(c) -> Column:
    """Epoch seconds to a timestamp; NULL when NULL or outside years 1 to 9999."""
    s = _col(c)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def epoch_date(c) -> Column:
    """UTC date of epoch seconds; NULL when NULL or outside years 1 to 9999."""
    s = _col(c)
    day = F.floor(s / F.lit(86400)).cast("int")
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.date_from_unix_date(day))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def arrival_hour(year="ingest_year", month="ingest_month", day="ingest_day",
                 hour="ingest_hour") -> Column:
    """Arrival hour of a landed row, from its ingest partition columns, as a UTC timestamp."""
    days = F.unix_date(F.make_date(_col(year), _col(month), _col(day))).cast("long")
    return F.timestamp_seconds(days * 86400 + _col(hour).cast("long") * 3600)
