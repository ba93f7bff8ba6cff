"""How many viewers watch at the same time.

Sessions open and close at instants; the number open at an instant is a running sum over all
changes up to it. To keep that sum from passing through one task, time is cut into slices of
a minute. Each slice is summed by itself and starts from what the slices before it add up to,
which takes one number per minute and one per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playlytics.operators.counts import iso_dated
from playlytics.operators.sessions import PLAYBACK_SESSIONS_SQL, sessionize

DAY, SLICE = 86_400_000_000, 60_000_000  # microseconds


def before(df: DataFrame, change: str, order: str, *within: str) -> DataFrame:
    """`df` with `before`, the sum of `change` over the earlier rows of each partition."""
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("before", F.coalesce(F.sum(change).over(earlier), F.lit(0)))


def peak_concurrent_viewers(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC date with an active session: peak_viewers, the greatest number of sessions active
    at one instant; peak_at, the first such instant; and viewers, the users active that date.

    A session is active from its first event to its last, both included, and on every date in
    between. Events without a time take no part.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    first, last = F.floor(start / F.lit(DAY)), F.floor(end / F.lit(DAY))
    spans = sessionize(iso_dated(events), gap_seconds, title=None).select(
        "user_id", start.alias("start"), end.alias("end"), first.alias("first"), last.alias("last"),
        F.explode(F.sequence(first, last)).alias("day"))
    # A count only rises where a session opens, so a date's peak is there or at its midnight.
    opens = F.struct(F.greatest("start", F.col("day") * DAY).alias("at"),
                     (F.col("day") == F.col("first")).cast("long").alias("change"), F.lit(True).alias("peak"))
    closes = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).cast("long").alias("change"),
                      F.lit(False).alias("peak"))
    changes = (spans.select(F.inline(F.when(F.col("day") == F.col("last"), F.array(opens, closes))
                                     .otherwise(F.array(opens))))
               .groupBy("at").agg(F.sum("change").alias("change"), F.max("peak").alias("peak"))
               .withColumn("slice", F.floor(F.col("at") / F.lit(SLICE)))
               .withColumn("day", F.floor(F.col("at") / F.lit(DAY))))
    slices = changes.groupBy("day", "slice").agg(F.sum("change").alias("change"))
    days = before(slices.groupBy("day").agg(F.sum("change").alias("change")), "change", "day")
    slices = before(slices, "change", "slice", "day").join(
        days.select("day", F.col("before").alias("days_before")), "day").select(
        "slice", (F.col("before") + F.col("days_before")).alias("open"))
    active = before(changes, "change", "at", "slice").join(slices, "slice").where("peak").select(
        "day", "at", (F.col("open") + F.col("before") + F.col("change")).alias("active"))
    peaks = active.groupBy("day").agg(F.max(F.struct("active", (-F.col("at")).alias("at"))).alias("peak"))
    viewers = spans.select("day", "user_id").distinct().groupBy("day").agg(F.count("*").alias("viewers"))
    return peaks.join(viewers, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        F.col("peak.active").alias("peak_viewers"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"),
        "viewers")


PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH s AS (SELECT user_id, session_start AS a, session_end AS b FROM ({PLAYBACK_SESSIONS_SQL})),
d AS (SELECT *, unnest(generate_series(CAST(a AS DATE)::TIMESTAMP, CAST(b AS DATE)::TIMESTAMP,
                                       INTERVAL 1 DAY)) AS day FROM s),
i AS (SELECT DISTINCT CAST(day AS DATE) AS event_date, greatest(a, day) AS instant FROM d),
n AS (SELECT i.event_date, i.instant, count(*) AS active FROM i JOIN s ON s.a <= i.instant AND s.b >= i.instant GROUP BY ALL),
p AS (SELECT event_date, active::BIGINT AS peak_viewers, instant AS peak_at FROM n
      QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY active DESC, instant) = 1)
SELECT event_date, peak_viewers, peak_at,
       (SELECT count(DISTINCT user_id)::BIGINT FROM d WHERE CAST(d.day AS DATE) = p.event_date) AS viewers
FROM p
"""
