"""Removal of redelivered copies of landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.schemas import INGEST_COLUMNS


def dedup_events(events: DataFrame, key: str = "event_id",
                 order: list[str] = INGEST_COLUMNS) -> DataFrame:
    """One row per key: the copy that landed first, by the arrival columns.

    ``min`` over a struct led by the arrival columns is a plain aggregate, so each task
    collapses its own copies before the shuffle; no sort of the whole table is needed.
    The remaining columns follow in the struct only to make the choice deterministic.
    """
    rest = [c for c in events.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    picked = events.groupBy(key).agg(first)
    return picked.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c)
                           for c in events.columns])


DEDUP_EVENTS_SQL = """
SELECT * FROM player_events
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY ingest_year, ingest_month, ingest_day, ingest_hour) = 1
"""
