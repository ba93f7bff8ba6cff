"""Counting queries over raw events: totals, distributions, top-k and day filters.

Every aggregate is a plain groupBy, so Spark plans a partial aggregation before the
shuffle and only one row per group and task crosses the network. Orderings put NULL
last and add the group key as a tie-break wherever a limit cuts the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from playlytics.functions import epoch_date, iso_time, normalize_device, utc_date
from playlytics.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from playlytics.functions import duckdb_sql as R


def total_events(df: DataFrame) -> DataFrame:
    """Number of rows; one row holding 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias("total_events"))


def count_by(df: DataFrame, key: str, name: str = "events", descending: bool = True) -> DataFrame:
    """Rows per distinct key value (NULL is a group), largest first or by key."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    if descending:
        return out.orderBy(F.col(name).desc(), F.col(key).asc_nulls_last())
    return out.orderBy(F.col(key).asc_nulls_last())


def top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest metric; ties go to the smaller key, NULL key last."""
    return df.orderBy(F.col(metric).desc(), F.col(key).asc_nulls_last()).limit(k)


def filter_event_type(df: DataFrame, event_type: str, column: str = "event_type") -> DataFrame:
    """Rows whose type equals the literal exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(event_type))


def country_distribution(events: DataFrame) -> DataFrame:
    return count_by(events, "country", "events")


def event_type_distribution(events: DataFrame) -> DataFrame:
    return count_by(events, "event_type", "events")


def device_distribution(events: DataFrame) -> DataFrame:
    norm = events.select(normalize_device("device_type").alias("device_type_norm"))
    return count_by(norm, "device_type_norm", "events")


def top_titles(epoch: DataFrame, play_type: str = "PLAY_START", k: int = 10) -> DataFrame:
    """Titles with the most play-start events (events, not distinct viewers)."""
    plays = filter_event_type(epoch, play_type).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("views"))
    return top_k(plays, "views", "title_id", k)


def daily_volume(epoch: DataFrame) -> DataFrame:
    """Rows per UTC event date of epoch seconds, oldest first, NULL date last."""
    dated = epoch.select(epoch_date("event_ts").alias("event_date"))
    return count_by(dated, "event_date", "total_events", descending=False)


def plays_per_day(epoch: DataFrame, play_type: str = "PLAY_START") -> DataFrame:
    dated = filter_event_type(epoch, play_type).select(epoch_date("event_ts").alias("event_date"))
    return count_by(dated, "event_date", "plays", descending=False)


def completion_rate(events: DataFrame, complete_type: str = "complete", k: int = 20) -> DataFrame:
    """Share of completion events among all of a title's events; top k titles."""
    rate = events.groupBy("title_id").agg(
        (F.count_if(F.col("event_type") == F.lit(complete_type)) / F.count(F.lit(1)))
        .cast("double").alias("completion_rate"))
    return top_k(rate, "completion_rate", "title_id", k)


def _day_seconds(day: dt.date) -> tuple[int, int]:
    start = (day - dt.date(1970, 1, 1)).days * 86400
    return start, start + 86399


def events_on_date(epoch: DataFrame, day: dt.date) -> DataFrame:
    """All rows of one UTC event date, with the date column; no row limit.

    The date test is stated as a range on the raw epoch column, which the Parquet scan
    can check against row-group statistics.
    """
    lo, hi = _day_seconds(day)
    rows = epoch.where(F.col("event_ts").between(lo, hi))
    return rows.withColumn("event_date", epoch_date("event_ts"))


def events_on_partition(processed: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one date from a date-partitioned table; the filter prunes to one folder."""
    return processed.where(F.col("event_date") == F.lit(day))


def null_date_events(epoch: DataFrame) -> DataFrame:
    """Rows whose epoch time gives no date (NULL, or outside years 1 to 9999), stated on
    the raw column so the scan can push the test down."""
    ts = F.col("event_ts")
    outside = (ts < F.lit(MIN_EPOCH_SECONDS)) | (ts > F.lit(MAX_EPOCH_SECONDS))
    return epoch.where(ts.isNull() | outside)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows with all columns, for a quick look; no order is implied."""
    return df.limit(n)


def iso_dated(events: DataFrame) -> DataFrame:
    """Player events with parsed time ``event_ts`` and UTC ``event_date``."""
    return events.withColumn("event_ts", iso_time("event_timestamp")).withColumn(
        "event_date", utc_date("event_ts"))


TOTAL_EVENTS_SQL = "SELECT count(*)::BIGINT AS total_events FROM epoch_events"

COUNTRY_DISTRIBUTION_SQL = """
SELECT country, count(*)::BIGINT AS events FROM epoch_events
GROUP BY country ORDER BY events DESC, country NULLS LAST
"""

TOP_TITLES_SQL = """
SELECT title_id, count(*)::BIGINT AS views FROM epoch_events
WHERE event_type = 'PLAY_START'
GROUP BY title_id ORDER BY views DESC, title_id ASC NULLS LAST LIMIT 10
"""

DAILY_VOLUME_SQL = f"""
SELECT {R.epoch_date('event_ts')} AS event_date, count(*)::BIGINT AS total_events
FROM epoch_events GROUP BY 1 ORDER BY 1 NULLS LAST
"""

EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*)::BIGINT AS events FROM player_events
GROUP BY event_type ORDER BY events DESC, event_type NULLS LAST
"""

COMPLETION_RATE_SQL = """
SELECT title_id,
       (count(*) FILTER (WHERE event_type = 'complete'))::DOUBLE / count(*) AS completion_rate
FROM player_events GROUP BY title_id
ORDER BY completion_rate DESC, title_id ASC NULLS LAST LIMIT 20
"""

PLAYS_PER_DAY_SQL = f"""
SELECT {R.epoch_date('event_ts')} AS event_date, count(*)::BIGINT AS plays
FROM epoch_events WHERE event_type = 'PLAY_START' GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DEVICE_DISTRIBUTION_SQL = f"""
SELECT {R.device_norm()} AS device_type_norm, count(*)::BIGINT AS events
FROM player_events GROUP BY 1 ORDER BY events DESC, 1 NULLS LAST
"""

EVENTS_ON_DATE_SQL = f"""
SELECT *, {R.epoch_date('event_ts')} AS event_date FROM epoch_events
WHERE {R.epoch_date('event_ts')} = DATE '2026-01-20'
"""

NULL_DATE_EVENTS_SQL = f"""
SELECT * FROM epoch_events WHERE {R.epoch_date('event_ts')} IS NULL
"""
