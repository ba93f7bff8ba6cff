"""Inactivity-gap sessions per user.

A session is a maximal run of a user's events in which each event follows the previous
one by at most the gap. To keep a very active user from landing in one task, events are
first aggregated into pieces per (user, gap-long time bucket, title), which always lie
inside one session; only those pieces, far fewer than the events, are ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playlytics.functions import utc_date
from playlytics.operators.counts import iso_dated



def _gap_sessions(df: DataFrame, part: list[str], start: str, end: str, gap_us: int,
                  out: str) -> DataFrame:
    """Number runs of intervals ordered by start: a new run begins when an interval
    starts more than the gap after every earlier interval of the partition has ended.
    Intervals may overlap; the running maximum of earlier ends handles that."""
    w = Window.partitionBy(*part).orderBy(start, end)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(end).over(before)
    fresh = (prev_end.isNull() | ((F.col(start) - prev_end) > F.lit(gap_us))).cast("int")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_fresh", fresh).withColumn(out, F.sum("_fresh").over(running)).drop(
        "_fresh")


def sessionize(events: DataFrame, gap_seconds: int = 1800, user: str = "user_id",
               ts: str = "event_ts", title: str | None = "title_id") -> DataFrame:
    """One row per session: user, session_start, session_end, events[, titles].

    Time is cut into buckets one gap long. Two events of a user in the same bucket are
    less than a gap apart, so they always share a session; each (user, bucket, title)
    therefore becomes one piece through a plain aggregate that combines rows map-side,
    however many events a user sends. The pieces, bounded by time span and titles
    rather than by events, are then chained per user: a piece joins the running session
    unless it starts more than the gap after all earlier pieces ended.
    """
    gap_us = gap_seconds * 1_000_000
    cols = [user, ts] + ([title] if title else [])
    e = (events.where(F.col(ts).isNotNull()).select(*cols)
         .withColumn("_t", F.unix_micros(F.col(ts)))
         .withColumn("_bucket", F.floor(F.col("_t") / F.lit(gap_us))))
    pieces = e.groupBy(user, "_bucket", *([title] if title else [])).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_s"), F.max("_t").alias("_e"))
    chained = _gap_sessions(pieces, [user], "_s", "_e", gap_us, "_sid")
    figures = [F.min("_s").alias("_start"), F.max("_e").alias("_end"),
               F.sum("_n").cast("long").alias("events")]
    if title:
        figures.append(F.countDistinct(title).alias("titles"))
    sessions = chained.groupBy(user, "_sid").agg(*figures)
    return sessions.select(
        user, F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"), "events",
        *(["titles"] if title else []))


def playback_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    return sessionize(iso_dated(events), gap_seconds)


def session_summary(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC date of their first event, with mean length and mean events."""
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    # Exact integer sums divided once keep the mean independent of summation order.
    mean_seconds = F.sum(micros).cast("double") / F.count(F.lit(1)) / F.lit(1e6)
    return sessions.withColumn("session_date", utc_date("session_start")).groupBy(
        "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        mean_seconds.alias("avg_seconds"),
        F.avg("events").cast("double").alias("avg_events"),
        F.countDistinct("user_id").alias("users"))


def _sessions_sql() -> str:
    from playlytics.functions import duckdb_sql as R
    return f"""
WITH e AS (SELECT user_id, {R.iso_ts('event_timestamp')} AS ts, title_id FROM player_events),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS fresh
      FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING)
                AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT title_id)::BIGINT AS titles
FROM s GROUP BY user_id, sid
"""


PLAYBACK_SESSIONS_SQL = _sessions_sql()

SESSION_SUMMARY_SQL = f"""
WITH p AS ({PLAYBACK_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS session_date, count(*)::BIGINT AS sessions,
       sum(epoch_us(session_end) - epoch_us(session_start))::DOUBLE / count(*) / 1e6
         AS avg_seconds,
       avg(events)::DOUBLE AS avg_events, count(DISTINCT user_id)::BIGINT AS users
FROM p GROUP BY 1
"""


# Session length bands, in seconds from first to last event: [lower, upper) and label.
LENGTH_BANDS = [(0, 300, "under 5 min"), (300, 1800, "5 to 30 min"),
                (1800, 7200, "30 to 120 min"), (7200, None, "120 min or more")]


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions and users per UTC session date and length band."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    band = None
    for lower, upper, label in reversed(LENGTH_BANDS):
        cond = seconds >= lower if upper is None else (seconds >= lower) & (seconds < upper)
        band = F.when(cond, F.lit(label)) if band is None else (
            F.when(cond, F.lit(label)).otherwise(band))
    return sessions.withColumns({"session_date": utc_date("session_start"),
                                 "length_band": band}).groupBy(
        "session_date", "length_band").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"))


SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH p AS ({PLAYBACK_SESSIONS_SQL}),
b AS (SELECT *, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS secs FROM p)
SELECT CAST(session_start AS DATE) AS session_date,
       CASE WHEN secs < 300 THEN 'under 5 min' WHEN secs < 1800 THEN '5 to 30 min'
            WHEN secs < 7200 THEN '30 to 120 min' ELSE '120 min or more' END AS length_band,
       count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users
FROM b GROUP BY 1, 2
"""
