"""Reports on small hand-built event tables with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from playlytics.operators import counts, dedup, usage
from playlytics.schemas import PLAYER_EVENTS

# Events made up for the test: offsets moving the date, odd case, NULLs, a bad time.
EDGE_ROWS = [
    ("e1", "play", "2024-03-01T10:00:00.000001+00:00", "user_1", "title_1", "web", "IN"),
    ("e2", "complete", "2024-03-01T11:00:00+00:00", "user_1", "title_1", " Mobile ", "IN"),
    ("e3", "play", "2024-03-01T23:30:00-02:00", "user_2", "title_1", "TV", "US"),
    ("e4", "Complete", "2024-03-02T02:00:00+00:00", "user_2", "title_1", None, None),
    ("e5", "search", "not-a-time", "user_3", "title_2", "tv", "UK"),
    ("e6", None, "2024-03-02T03:00:00+00:00", "user_3", "title_2", "tv", "UK"),
]


def edge_events(spark):
    df = spark.createDataFrame(
        EDGE_ROWS, "event_id string, event_type string, event_timestamp string, user_id string,"
                   " title_id string, device_type string, country string")
    return df


def test_completion_rate_and_country_counts(spark):
    rates = {r.title_id: r.completion_rate for r in counts.completion_rate(edge_events(spark)).collect()}
    assert rates == {"title_1": 0.25, "title_2": 0.0}
    countries = {r.country: r.events for r in counts.country_distribution(edge_events(spark)).collect()}
    assert countries == {"IN": 2, "UK": 2, "US": 1, None: 1}


def test_latest_device_differs_from_greatest(spark):
    rows = usage.latest_device_per_user_title(edge_events(spark)).where(
        F.col("user_id") == "user_1").collect()
    assert [(r.latest_device_type, r.last_event_ts) for r in rows] == [
        ("mobile", dt.datetime(2024, 3, 1, 11))]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "country string, event_ts bigint")
    assert counts.total_events(empty).first().total_events == 0
    assert counts.country_distribution(empty).count() == 0


def test_top_titles_ties_break_on_title(spark):
    rows = [(t, "PLAY_START") for t in [3, 3, 2, 2, 1, 1, None, None, 4]]
    rows += [(5, "play_start"), (5, "PLAY_START ")]
    df = spark.createDataFrame(rows, "title_id bigint, event_type string")
    got = [tuple(r) for r in counts.top_titles(df, k=4).collect()]
    assert got == [(1, 2), (2, 2), (3, 2), (None, 2)]


def test_dedup_keeps_earliest_landing(spark):
    base = ("x1", "play", "2024-03-01T10:00:00Z", "user_1", "p", "title_1", "tv", "IN",
            "user_1", 1, 2, None)
    other = ("x2", "stop", "2024-03-01T10:05:00Z", "user_1", "p", "title_1", "tv", "IN",
             "user_1", 3, None, None)
    rows = [base + (2024, 3, 2, 5), base + (2024, 3, 1, 23), base + (2024, 3, 1, 23),
            other + (2024, 3, 1, 1)]
    out = dedup.dedup_events(spark.createDataFrame(rows, PLAYER_EVENTS)).collect()
    assert sorted((r.event_id, r.ingest_day, r.ingest_hour) for r in out) == [
        ("x1", 1, 23), ("x2", 1, 1)]
