"""Usage reports over ISO-dialect player events: activity, reach, watch time, delays.

All are groupBy plans on built-in expressions. Distinct counts group first by
(key, distinct column), so a hot key such as one very popular title is spread over many
tasks before its final count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from playlytics.functions import arrival_hour, normalize_device, utc_hour
from playlytics.functions import duckdb_sql as R
from playlytics.operators.counts import iso_dated


def _count() -> F.Column:
    return F.count(F.lit(1))


def daily_active_users(events: DataFrame) -> DataFrame:
    return iso_dated(events).groupBy("event_date").agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("profile_id").alias("active_profiles"))


def title_daily_plays(events: DataFrame, play_type: str = "play") -> DataFrame:
    plays = iso_dated(events.where(F.col("event_type") == F.lit(play_type)))
    return plays.groupBy("event_date", "title_id").agg(
        _count().alias("plays"), F.countDistinct("user_id").alias("viewers"))


def device_country_usage(events: DataFrame) -> DataFrame:
    return events.withColumn("device_type_norm", normalize_device("device_type")).groupBy(
        "device_type_norm", "country").agg(
        _count().alias("events"), F.countDistinct("user_id").alias("users"))


def normalize_phrase(text: str | None) -> str | None:
    """Unicode NFC, lower case, outer white space removed, inner runs made one space."""
    import re
    import unicodedata
    if text is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()


def normalize_phrase_udf() -> F.Column:
    """Vectorized wrapper of ``normalize_phrase``.

    Spark has no Unicode normalization function; this is the one step done in Python.
    The function is defined here, self-contained, so workers need not import this package.
    """
    def normalize(texts: pd.Series) -> pd.Series:
        import re
        import unicodedata
        space = re.compile(r"\s+")
        return texts.map(lambda t: None if t is None else space.sub(
            " ", unicodedata.normalize("NFC", t).lower()).strip())

    return F.pandas_udf(normalize, T.StringType())


def phrase(text: Column) -> Column:
    """``text`` normalized like ``normalize_phrase``.

    Pure-ASCII phrases, which Unicode normalization cannot change, are normalized with
    JVM string functions; only the others are handed to the vectorized Python path (the
    ASCII ones reach it as NULLs), all in one scan.
    """
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    plain = F.trim(F.regexp_replace(F.lower(text), r"[\s\x1c-\x1f]+", " "))
    other = normalize_phrase_udf()(F.when(~ascii_only, text))
    return F.when(ascii_only, plain).otherwise(other)


def search_query_counts(events: DataFrame, search_type: str = "search") -> DataFrame:
    """Searches and searching users per normalized phrase."""
    searches = events.where((F.col("event_type") == F.lit(search_type))
                            & F.col("search_query").isNotNull())
    phrases = searches.select(phrase(F.col("search_query")).alias("query"), "user_id")
    return phrases.where(F.col("query") != "").groupBy("query").agg(
        _count().alias("searches"), F.countDistinct("user_id").alias("users"))


def title_watch_time(events: DataFrame, play_type: str = "play") -> DataFrame:
    return events.groupBy("title_id").agg(
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("watch_seconds"),
        F.count("duration_seconds").alias("watch_events"),
        F.countDistinct(F.when(F.col("event_type") == F.lit(play_type), F.col("user_id")))
        .alias("viewers"),
    ).withColumn("avg_seconds", F.when(
        F.col("watch_events") > 0, F.col("watch_seconds") / F.col("watch_events")))


def user_engagement_daily(events: DataFrame, complete_type: str = "complete") -> DataFrame:
    return iso_dated(events).groupBy("event_date", "user_id").agg(
        _count().alias("events"),
        F.countDistinct("title_id").alias("titles"),
        F.count_if(F.col("event_type") == F.lit(complete_type)).alias("completes"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("watch_seconds"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"))


def hourly_volume(events: DataFrame) -> DataFrame:
    hourly = iso_dated(events).withColumn("event_hour", utc_hour("event_ts"))
    return hourly.groupBy("event_hour").agg(
        _count().alias("events"), F.countDistinct("user_id").alias("users"))


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Active users per date split by whether the date is the user's first date.

    The user's first date is a window minimum over the distinct (date, user) pairs, so
    the events are scanned once and the window sees at most one row per user and date.
    """
    active = (iso_dated(events).where(F.col("event_date").isNotNull()
                                      & F.col("user_id").isNotNull())
              .select("event_date", "user_id").distinct())
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    return active.withColumn("first_date", first).groupBy("event_date").agg(
        _count().alias("active_users"),
        F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
    ).withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def latest_device_per_user_title(events: DataFrame) -> DataFrame:
    """Device of the latest event per date, user and title (ties: greatest device)."""
    dated = iso_dated(events).withColumn("device_type_norm", normalize_device("device_type"))
    usable = F.col("event_ts").isNotNull() & F.col("device_type_norm").isNotNull()
    latest = F.max(F.when(usable, F.struct("event_ts", "device_type_norm")))
    return dated.groupBy("event_date", "user_id", "title_id").agg(
        latest.getField("device_type_norm").alias("latest_device_type"),
        F.max("event_ts").alias("last_event_ts"))


def title_completion_funnel(events: DataFrame, play_type: str = "play",
                            complete_type: str = "complete") -> DataFrame:
    per_user = (events.where(F.col("title_id").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("title_id", "user_id").agg(
                    F.max(F.col("event_type") == F.lit(play_type)).alias("played"),
                    F.max(F.col("event_type") == F.lit(complete_type)).alias("completed")))
    return (per_user.groupBy("title_id").agg(
        F.count_if(F.col("played")).alias("players"),
        F.count_if(F.col("played") & F.col("completed")).alias("completers"))
        .where(F.col("players") > 0)
        .withColumn("funnel_rate", (F.col("completers") / F.col("players")).cast("double")))


def curated_daily_metrics(events: DataFrame, complete_type: str = "complete") -> DataFrame:
    return iso_dated(events).groupBy("event_date").agg(
        _count().alias("events"),
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("title_id").alias("titles"),
        F.count_if(F.col("event_type") == F.lit(complete_type)).alias("complete_events"),
    ).withColumn("completion_share", (F.col("complete_events") / F.col("events")).cast("double"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Delay in whole hours from the event's UTC hour to its arrival hour, per event date."""
    dated = iso_dated(events)
    delay = ((F.unix_seconds(arrival_hour()) - F.unix_seconds(utc_hour("event_ts")))
             / F.lit(3600)).cast("long")
    d = dated.withColumn("delay_hours", delay)
    return d.groupBy("event_date").agg(
        _count().alias("rows"),
        F.count_if(F.col("delay_hours").between(0, 1)).alias("on_time_rows"),
        F.count_if(F.col("delay_hours").between(2, 24)).alias("late_rows"),
        F.count_if(F.col("delay_hours") > 24).alias("very_late_rows"),
        F.max("delay_hours").alias("max_delay_hours"))


def ingest_hour_volume(events: DataFrame) -> DataFrame:
    keys = ["ingest_year", "ingest_month", "ingest_day", "ingest_hour"]
    return events.groupBy(*keys).agg(
        _count().alias("rows"), F.countDistinct("event_id").alias("events")).orderBy(*keys)


def partition_key_skew(records: DataFrame) -> DataFrame:
    """Records and keys per shard, naming the hottest key (ties: smallest key)."""
    per_key = records.groupBy("shard_id", "partition_key").agg(_count().alias("n"))
    hottest = F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition_key").alias("key")))
    return per_key.groupBy("shard_id").agg(
        F.sum("n").alias("records"),
        F.count("partition_key").alias("keys"),
        hottest.alias("top")).select(
        "shard_id", "records", "keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).alias("top_key_records"),
        ((-F.col("top.neg")) / F.col("records")).cast("double").alias("top_key_share"))


_DATE = R.iso_date("event_timestamp")
_TS = R.iso_ts("event_timestamp")

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS event_date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT profile_id)::BIGINT AS active_profiles
FROM player_events GROUP BY 1
"""

TITLE_DAILY_PLAYS_SQL = f"""
SELECT {_DATE} AS event_date, title_id, count(*)::BIGINT AS plays,
       count(DISTINCT user_id)::BIGINT AS viewers
FROM player_events WHERE event_type = 'play' GROUP BY 1, 2
"""

DEVICE_COUNTRY_USAGE_SQL = f"""
SELECT {R.device_norm()} AS device_type_norm, country, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM player_events GROUP BY 1, 2
"""

TITLE_WATCH_TIME_SQL = """
SELECT title_id, coalesce(sum(duration_seconds), 0)::BIGINT AS watch_seconds,
       count(duration_seconds)::BIGINT AS watch_events,
       count(DISTINCT CASE WHEN event_type = 'play' THEN user_id END)::BIGINT AS viewers,
       CASE WHEN count(duration_seconds) > 0
            THEN sum(duration_seconds)::DOUBLE / count(duration_seconds) END AS avg_seconds
FROM player_events GROUP BY title_id
"""

USER_ENGAGEMENT_DAILY_SQL = f"""
SELECT {_DATE} AS event_date, user_id, count(*)::BIGINT AS events,
       count(DISTINCT title_id)::BIGINT AS titles,
       count(*) FILTER (WHERE event_type = 'complete')::BIGINT AS completes,
       coalesce(sum(duration_seconds), 0)::BIGINT AS watch_seconds,
       min({_TS}) AS first_ts, max({_TS}) AS last_ts
FROM player_events GROUP BY 1, 2
"""

HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS event_hour, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM player_events GROUP BY 1
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH active AS (
  SELECT DISTINCT {_DATE} AS event_date, user_id FROM player_events
  WHERE {_DATE} IS NOT NULL AND user_id IS NOT NULL),
first AS (SELECT user_id, min(event_date) AS first_date FROM active GROUP BY user_id)
SELECT a.event_date, count(*)::BIGINT AS active_users,
       count(*) FILTER (WHERE a.event_date = f.first_date)::BIGINT AS new_users,
       count(*) FILTER (WHERE a.event_date > f.first_date)::BIGINT AS returning_users
FROM active a JOIN first f USING (user_id) GROUP BY 1
"""

LATEST_DEVICE_PER_USER_TITLE_SQL = f"""
WITH d AS (SELECT {_DATE} AS event_date, user_id, title_id, {_TS} AS ts,
                  {R.device_norm()} AS dev FROM player_events)
SELECT event_date, user_id, title_id,
       max_by(dev, (ts, dev)) FILTER (WHERE ts IS NOT NULL AND dev IS NOT NULL)
         AS latest_device_type,
       max(ts) AS last_event_ts
FROM d GROUP BY 1, 2, 3
"""

TITLE_COMPLETION_FUNNEL_SQL = """
WITH u AS (
  SELECT title_id, user_id, bool_or(event_type = 'play') AS played,
         bool_or(event_type = 'complete') AS completed
  FROM player_events WHERE title_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2)
SELECT title_id, count(*) FILTER (WHERE played)::BIGINT AS players,
       count(*) FILTER (WHERE played AND completed)::BIGINT AS completers,
       (count(*) FILTER (WHERE played AND completed))::DOUBLE
         / count(*) FILTER (WHERE played) AS funnel_rate
FROM u GROUP BY 1 HAVING count(*) FILTER (WHERE played) > 0
"""

CURATED_DAILY_METRICS_SQL = f"""
SELECT {_DATE} AS event_date, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT title_id)::BIGINT AS titles,
       count(*) FILTER (WHERE event_type = 'complete')::BIGINT AS complete_events,
       (count(*) FILTER (WHERE event_type = 'complete'))::DOUBLE / count(*) AS completion_share
FROM player_events GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT {_DATE} AS event_date,
         (epoch(make_timestamp(ingest_year, ingest_month, ingest_day, ingest_hour, 0, 0))
          - epoch(date_trunc('hour', {_TS}))) // 3600 AS delay
  FROM player_events)
SELECT event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay BETWEEN 0 AND 1)::BIGINT AS on_time_rows,
       count(*) FILTER (WHERE delay BETWEEN 2 AND 24)::BIGINT AS late_rows,
       count(*) FILTER (WHERE delay > 24)::BIGINT AS very_late_rows,
       max(delay)::BIGINT AS max_delay_hours
FROM d GROUP BY 1
"""

INGEST_HOUR_VOLUME_SQL = """
SELECT ingest_year, ingest_month, ingest_day, ingest_hour, count(*)::BIGINT AS rows,
       count(DISTINCT event_id)::BIGINT AS events
FROM player_events GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

PARTITION_KEY_SKEW_SQL = """
WITH k AS (SELECT shard_id, partition_key, count(*) AS n FROM stream_records GROUP BY 1, 2)
SELECT shard_id, sum(n)::BIGINT AS records, count(partition_key)::BIGINT AS keys,
       arg_min(partition_key, (-n, partition_key)) AS top_key,
       max(n)::BIGINT AS top_key_records, (max(n) / sum(n))::DOUBLE AS top_key_share
FROM k GROUP BY 1
"""

SEARCH_QUERY_COUNTS_SQL = """
WITH q AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(search_query)), '\\s+', ' ', 'g')) AS query,
         user_id
  FROM player_events WHERE event_type = 'search' AND search_query IS NOT NULL)
SELECT query, count(*)::BIGINT AS searches, count(DISTINCT user_id)::BIGINT AS users
FROM q WHERE query <> '' GROUP BY query
"""
