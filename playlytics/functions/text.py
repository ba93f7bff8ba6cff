"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_device(c="device_type") -> Column:
    """Lower-case and strip leading/trailing U+0020 spaces (tabs and no-break spaces stay)."""
    return F.trim(F.lower(_col(c)))


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_unicode_ws(c) -> Column:
    """Remove all leading and trailing white space, no-break and wide spaces too."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def completion_flag(c="event_type", literal: str = "complete") -> Column:
    """1 when the event type equals the completion literal exactly, else 0 (NULL too)."""
    return F.when(_col(c) == F.lit(literal), F.lit(1)).otherwise(F.lit(0))
