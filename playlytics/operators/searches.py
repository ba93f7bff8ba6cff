"""What viewers play after a search, and which searches leave them empty-handed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.functions import duckdb_sql as R
from playlytics.operators.counts import iso_dated
from playlytics.operators.neighbours import with_next
from playlytics.operators.usage import phrase


def search_outcomes(events: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Per normalized phrase: query, searches, led_to_play, share and top_title_id, the title it
    led to most often.

    A search leads to the user's first play within `within_minutes`, unless the user searches
    again before or at that play. Repeated events count once. Among titles played at the same
    time or led to equally often, the first by name is taken.
    """
    timed = iso_dated(events).where("event_ts IS NOT NULL")
    searches = (timed.where("event_type = 'search' AND search_query IS NOT NULL")
                .select("user_id", "event_ts", phrase(F.col("search_query")).alias("query"))
                .where("query != ''").distinct())
    plays = timed.where("event_type = 'play' AND title_id IS NOT NULL")
    # With one row for each moment of a user, only the next moment can hold the play.
    moments = (searches.select("user_id", "event_ts", F.lit(True).alias("searched"), F.lit(None).alias("title_id"))
               .union(plays.select("user_id", "event_ts", F.lit(False), "title_id"))
               .groupBy("user_id", "event_ts")
               .agg(F.max("searched").alias("searched"), F.min("title_id").alias("title_id")))
    soon = F.unix_micros("next.event_ts") - F.unix_micros("row.event_ts") <= within_minutes * 60_000_000
    later = F.when(soon & ~F.col("next.searched"), F.col("next.title_id"))
    led = with_next(moments).where("row.searched").select(
        "user_id", "row.event_ts", F.coalesce("row.title_id", later).alias("title_id"))
    counts = searches.join(led, ["user_id", "event_ts"]).groupBy("query", "title_id").agg(F.count("*").alias("n"))
    played = F.when(F.col("title_id").isNotNull(), F.col("n"))
    top = F.min(F.when(played.isNotNull(), F.struct(-F.col("n"), "title_id")))
    return counts.groupBy("query").agg(
        F.sum("n").alias("searches"), F.coalesce(F.sum(played), F.lit(0)).alias("led_to_play"),
        top["title_id"].alias("top_title_id")
    ).select("query", "searches", "led_to_play", (F.col("led_to_play") / F.col("searches")).alias("share"),
             "top_title_id")


SEARCH_OUTCOMES_SQL = f"""
WITH e AS (SELECT *, {R.iso_ts('event_timestamp')} AS ts,
                  trim(regexp_replace(lower(nfc_normalize(search_query)), '\\s+', ' ', 'g')) AS query
           FROM player_events),
s AS (SELECT DISTINCT user_id, ts, query FROM e WHERE event_type = 'search' AND query <> '' AND ts IS NOT NULL),
m AS (SELECT DISTINCT user_id, ts FROM s),
p AS (SELECT user_id, ts, min(title_id) AS title_id FROM e
      WHERE event_type = 'play' AND title_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
a AS (SELECT s.*, p.ts AS play_ts, p.title_id FROM s ASOF LEFT JOIN p ON s.user_id = p.user_id AND s.ts <= p.ts),
b AS (SELECT a.query, CASE WHEN play_ts <= a.ts + INTERVAL 30 MINUTE AND (m.ts IS NULL OR m.ts > play_ts)
                           THEN title_id END AS title_id
      FROM a ASOF LEFT JOIN m ON a.user_id = m.user_id AND a.ts < m.ts),
c AS (SELECT query, title_id, count(*) AS n FROM b GROUP BY ALL)
SELECT query, sum(n)::BIGINT AS searches, coalesce(sum(n) FILTER (title_id IS NOT NULL), 0)::BIGINT AS led_to_play,
       led_to_play / searches AS share,
       arg_min(title_id, (-n, title_id)) FILTER (title_id IS NOT NULL) AS top_title_id
FROM c GROUP BY query
"""
