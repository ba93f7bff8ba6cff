"""Accounts that seem to be used by more people than their owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.functions import duckdb_sql as R, strip_unicode_ws
from playlytics.operators.counts import iso_dated
from playlytics.operators.neighbours import with_next


def account_sharing(events: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Users seen in two countries within `within_minutes`: user_id, switches (times the country
    changed that fast), countries, first_switch and last_switch.

    Country names are compared in upper case without surrounding white space, UK as GB. Events
    without a time or a country take no part, and repeated events count once.
    """
    country = F.upper(strip_unicode_ws("country"))
    seen = iso_dated(events).select("user_id", "event_ts", F.when(country == "UK", "GB").otherwise(country).alias(
        "country")).where("event_ts IS NOT NULL AND country != ''").distinct()
    apart = F.unix_micros("next.event_ts") - F.unix_micros("row.event_ts")
    switches = with_next(seen).where((F.col("row.country") != F.col("next.country"))
                                     & (apart <= within_minutes * 60_000_000))
    countries = F.array_union(F.collect_set("row.country"), F.collect_set("next.country"))
    return switches.groupBy("user_id").agg(
        F.count("*").alias("switches"), F.sort_array(countries).alias("countries"),
        F.min("next.event_ts").alias("first_switch"), F.max("next.event_ts").alias("last_switch"))


ACCOUNT_SHARING_SQL = f"""
WITH e AS (SELECT user_id, {R.iso_ts('event_timestamp')} AS ts, upper({R.unicode_stripped('country')}) AS c
           FROM player_events),
d AS (SELECT DISTINCT user_id, ts, CASE c WHEN 'UK' THEN 'GB' ELSE c END AS country
      FROM e WHERE ts IS NOT NULL AND c <> ''),
s AS (SELECT *, lag(ts) OVER w AS before_ts, lag(country) OVER w AS before
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, country))
SELECT user_id, count(*)::BIGINT AS switches,
       list_sort(list_distinct(list_concat(list(country), list(before)))) AS countries,
       min(ts) AS first_switch, max(ts) AS last_switch
FROM s WHERE country <> before AND ts - before_ts <= INTERVAL 60 MINUTE GROUP BY user_id
"""
