"""Read-only reports over the raw zone, one function per report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import (accounts, anomalies, churn, concurrency, counts, dedup, enrich, households,
                                  quality, records, searches, sessions, sketches, titles, trends, usage, viewing)
from playlytics.session import use_utc
from playlytics.sources import read_raw_table


def player_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw_table(spark, raw_dir, "player_events")


def epoch_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw_table(spark, raw_dir, "epoch_events")


def stream_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw_table(spark, raw_dir, "stream_records")


def title_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, "title_catalog")


def total_events(spark, raw_dir):
    return counts.total_events(epoch_events(spark, raw_dir))


def country_distribution(spark, raw_dir):
    return counts.country_distribution(epoch_events(spark, raw_dir))


def top_titles(spark, raw_dir):
    return counts.top_titles(epoch_events(spark, raw_dir))


def daily_volume(spark, raw_dir):
    return counts.daily_volume(epoch_events(spark, raw_dir))


def event_type_distribution(spark, raw_dir):
    return counts.event_type_distribution(player_events(spark, raw_dir))


def completion_rate(spark, raw_dir):
    return counts.completion_rate(player_events(spark, raw_dir))


def plays_per_day(spark, raw_dir):
    return counts.plays_per_day(epoch_events(spark, raw_dir))


def device_distribution(spark, raw_dir):
    return counts.device_distribution(player_events(spark, raw_dir))


INSPECTED_DATE = dt.date(2026, 1, 20)


def events_on_date(spark, raw_dir, day: dt.date = INSPECTED_DATE):
    return counts.events_on_date(epoch_events(spark, raw_dir), day)


def null_date_events(spark, raw_dir):
    return counts.null_date_events(epoch_events(spark, raw_dir))


def preview_events(spark, raw_dir, n: int = 10):
    use_utc(spark)
    return counts.preview(read_raw_table(spark, raw_dir, "player_events"), n)


def approx_daily_active_users(spark, raw_dir):
    return sketches.approx_daily_active_users(player_events(spark, raw_dir))


def approx_title_reach(spark, raw_dir):
    return sketches.approx_title_reach(player_events(spark, raw_dir))


def approx_position_quantiles(spark, raw_dir):
    return sketches.approx_position_quantiles(player_events(spark, raw_dir))


def approx_top_titles(spark, raw_dir):
    return sketches.approx_top_titles(player_events(spark, raw_dir))


def household_components(spark, raw_dir):
    return households.household_components(player_events(spark, raw_dir))


def volume_anomaly_model(spark, raw_dir):
    return anomalies.volume_anomaly_model(player_events(spark, raw_dir))


def daily_volume_anomalies(spark, raw_dir):
    return anomalies.daily_volume_anomalies(player_events(spark, raw_dir))


def daily_active_users(spark, raw_dir):
    return usage.daily_active_users(player_events(spark, raw_dir))


def title_daily_plays(spark, raw_dir):
    return usage.title_daily_plays(player_events(spark, raw_dir))


def device_country_usage(spark, raw_dir):
    return usage.device_country_usage(player_events(spark, raw_dir))


def search_query_counts(spark, raw_dir):
    return usage.search_query_counts(player_events(spark, raw_dir))


def title_watch_time(spark, raw_dir):
    return usage.title_watch_time(player_events(spark, raw_dir))


def user_engagement_daily(spark, raw_dir):
    return usage.user_engagement_daily(player_events(spark, raw_dir))


def hourly_volume(spark, raw_dir):
    return usage.hourly_volume(player_events(spark, raw_dir))


def new_vs_returning_users(spark, raw_dir):
    return usage.new_vs_returning_users(player_events(spark, raw_dir))


def latest_device_per_user_title(spark, raw_dir):
    return usage.latest_device_per_user_title(player_events(spark, raw_dir))


def title_completion_funnel(spark, raw_dir):
    return usage.title_completion_funnel(player_events(spark, raw_dir))


def late_arrivals(spark, raw_dir):
    return usage.late_arrivals(player_events(spark, raw_dir))


def ingest_hour_volume(spark, raw_dir):
    return usage.ingest_hour_volume(player_events(spark, raw_dir))


def partition_key_skew(spark, raw_dir):
    return usage.partition_key_skew(stream_records(spark, raw_dir))


def dq_row_outcomes(spark, raw_dir):
    return quality.row_outcomes(epoch_events(spark, raw_dir), quality.epoch_row_rules())


def partition_health(spark, raw_dir):
    return quality.epoch_partition_health(epoch_events(spark, raw_dir))


def schema_drift(spark, raw_dir):
    return quality.schema_drift(stream_records(spark, raw_dir))


def dedup_events(spark, raw_dir):
    return dedup.dedup_events(player_events(spark, raw_dir))


def unified_events(spark, raw_dir):
    return enrich.unified_events(player_events(spark, raw_dir), epoch_events(spark, raw_dir))


def playback_sessions(spark, raw_dir):
    return sessions.playback_sessions(player_events(spark, raw_dir))


def session_summary(spark, raw_dir):
    return sessions.session_summary(sessions.playback_sessions(player_events(spark, raw_dir)))


def retain_raw_payload(spark, raw_dir):
    return records.retain_raw_payload(stream_records(spark, raw_dir))


def user_retention_cohorts(spark, raw_dir):
    return trends.user_retention_cohorts(player_events(spark, raw_dir))


def completion_by_device(spark, raw_dir):
    return trends.completion_by_device(player_events(spark, raw_dir))


def title_trending(spark, raw_dir):
    return trends.title_trending(player_events(spark, raw_dir))


def session_length_distribution(spark, raw_dir):
    return sessions.session_length_distribution(
        sessions.playback_sessions(player_events(spark, raw_dir)))


def completion_latency(spark, raw_dir):
    return trends.completion_latency(player_events(spark, raw_dir))


def peak_concurrent_viewers(spark, raw_dir):
    return concurrency.peak_concurrent_viewers(player_events(spark, raw_dir))


def watch_next_titles(spark, raw_dir):
    return titles.watch_next_titles(player_events(spark, raw_dir))


def account_sharing(spark, raw_dir):
    return accounts.account_sharing(player_events(spark, raw_dir))


def search_outcomes(spark, raw_dir):
    return searches.search_outcomes(player_events(spark, raw_dir))


def audience_retention_curve(spark, raw_dir):
    return viewing.audience_retention_curve(player_events(spark, raw_dir), title_catalog(spark, raw_dir))


def continue_watching(spark, raw_dir):
    return viewing.continue_watching(player_events(spark, raw_dir), title_catalog(spark, raw_dir))


def genre_daily_usage(spark, raw_dir):
    return viewing.genre_daily_usage(player_events(spark, raw_dir), title_catalog(spark, raw_dir))


def churn_risk(spark, raw_dir, as_of=dt.datetime(2026, 1, 28, tzinfo=dt.timezone.utc)):
    return churn.churn_risk(player_events(spark, raw_dir), as_of)
