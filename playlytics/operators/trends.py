"""Retention, device completion and title trends over ISO-dialect player events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playlytics.functions import normalize_device
from playlytics.functions import duckdb_sql as R
from playlytics.operators.counts import iso_dated


def _week_start(d: F.Column) -> F.Column:
    """Monday of the ISO week holding the date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each first-week cohort active in each later week.

    One row per (cohort_week, week_offset) with active users; the cohort's size is its
    offset-0 count. Rows without a date are left out.
    """
    weeks = (iso_dated(events).where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", _week_start(F.col("event_date")).alias("week")).distinct())
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    counts = active.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_week").withColumn(
        "retention", (F.col("active_users") / F.col("cohort_users")).cast("double"))


def completion_by_device(events: DataFrame, play_type: str = "play",
                         complete_type: str = "complete") -> DataFrame:
    """Plays, completions and their ratio per normalized device and country."""
    d = events.withColumn("device_type_norm", normalize_device("device_type"))
    out = d.groupBy("device_type_norm", "country").agg(
        F.count_if(F.col("event_type") == F.lit(play_type)).alias("plays"),
        F.count_if(F.col("event_type") == F.lit(complete_type)).alias("completes"),
        F.countDistinct("user_id").alias("users"))
    return out.withColumn("completion_share", F.when(
        F.col("plays") > 0, F.col("completes") / F.col("plays")).cast("double"))


def title_trending(events: DataFrame, play_type: str = "play") -> DataFrame:
    """Plays and viewers per title and date with the change from the previous calendar
    date (0 plays when the title had none that day)."""
    plays = (iso_dated(events.where(F.col("event_type") == F.lit(play_type)))
             .where(F.col("event_date").isNotNull())
             .groupBy("title_id", "event_date").agg(
                 F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("viewers")))
    w = Window.partitionBy("title_id").orderBy("event_date")
    prev_date, prev_plays = F.lag("event_date").over(w), F.lag("plays").over(w)
    previous = F.when(prev_date == F.date_sub("event_date", 1), prev_plays).otherwise(F.lit(0))
    out = plays.withColumn("previous_plays", previous.cast("long"))
    return out.withColumns({
        "change": F.col("plays") - F.col("previous_plays"),
        "growth": F.when(F.col("previous_plays") > 0,
                         (F.col("plays") - F.col("previous_plays")) / F.col("previous_plays"))
        .cast("double")})


_DATE = R.iso_date("event_timestamp")

USER_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', {_DATE})::DATE AS week FROM player_events
           WHERE {_DATE} IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
c AS (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
             count(*)::BIGINT AS active_users FROM w JOIN f USING (user_id) GROUP BY 1, 2),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_users FROM f GROUP BY 1)
SELECT cohort_week, week_offset, active_users, cohort_users,
       active_users::DOUBLE / cohort_users AS retention
FROM c JOIN s USING (cohort_week)
"""

COMPLETION_BY_DEVICE_SQL = f"""
SELECT {R.device_norm()} AS device_type_norm, country,
       count(*) FILTER (WHERE event_type = 'play')::BIGINT AS plays,
       count(*) FILTER (WHERE event_type = 'complete')::BIGINT AS completes,
       count(DISTINCT user_id)::BIGINT AS users,
       CASE WHEN count(*) FILTER (WHERE event_type = 'play') > 0 THEN
         (count(*) FILTER (WHERE event_type = 'complete'))::DOUBLE
         / count(*) FILTER (WHERE event_type = 'play') END AS completion_share
FROM player_events GROUP BY 1, 2
"""

TITLE_TRENDING_SQL = f"""
WITH p AS (SELECT title_id, {_DATE} AS event_date, count(*)::BIGINT AS plays,
                  count(DISTINCT user_id)::BIGINT AS viewers
           FROM player_events WHERE event_type = 'play' AND {_DATE} IS NOT NULL GROUP BY 1, 2)
SELECT a.title_id, a.event_date, a.plays, a.viewers,
       coalesce(b.plays, 0)::BIGINT AS previous_plays,
       a.plays - coalesce(b.plays, 0) AS change,
       CASE WHEN b.plays > 0 THEN (a.plays - b.plays)::DOUBLE / b.plays END AS growth
FROM p a LEFT JOIN p b ON a.title_id IS NOT DISTINCT FROM b.title_id
                       AND b.event_date = a.event_date - 1
"""


def completion_latency(events: DataFrame, play_type: str = "play",
                       complete_type: str = "complete", accuracy: int = 10000) -> DataFrame:
    """Per title, how long users take from their first play to their first completion.

    First plays are a grouped minimum per (title, user); completions are joined to them
    and the first one at or after the play gives the user's latency. Both minimums are
    plain aggregates, so a user or title holding a large share of the rows is combined
    map-side, and the join of completions to first plays is one Spark can split when a
    key is skewed. Per title: users who completed after playing, and approximate median
    and 90th percentile of their latencies in seconds.
    """
    timed = iso_dated(events).where(
        F.col("event_ts").isNotNull() & F.col("title_id").isNotNull()
        & F.col("user_id").isNotNull())
    keys = ["title_id", "user_id"]
    first_play = timed.where(F.col("event_type") == F.lit(play_type)).groupBy(*keys).agg(
        F.min(F.unix_micros("event_ts")).alias("_play"))
    completes = timed.where(F.col("event_type") == F.lit(complete_type)).select(
        *keys, F.unix_micros("event_ts").alias("_done"))
    after = completes.join(first_play, keys).where(F.col("_done") >= F.col("_play"))
    per_user = after.groupBy(*keys).agg(
        ((F.min("_done") - F.min("_play")) / F.lit(1e6)).alias("secs"))
    q = F.percentile_approx("secs", [0.5, 0.9], accuracy)
    return per_user.groupBy("title_id").agg(F.count(F.lit(1)).alias("completers"),
                                            q.alias("_q")).select(
        "title_id", "completers", F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"))
