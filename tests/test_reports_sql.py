"""Reports compared with their DuckDB statements on the sf0.01 and odd tables."""

import pytest
from tests.compare import assert_same_rows
from tests.conftest import duck_for


STEP_NAMES = ["scan_table", "scan_incremental", "sink_parquet", "sink_partitioned", "sink_catalog",
              "epoch_to_date", "epoch_to_timestamp", "resolve_time_column", "parse_event_time",
              "timestamp_to_date", "completion_flag", "normalize_device", "cast_duration",
              "filter_event_type", "user_title_daily", "sorted_counts", "top_k",
              "stream_transform", "dq_ruleset", "dq_publish"]


@pytest.mark.parametrize("name", STEP_NAMES)
def test_step_matches_sql(spark, sf001, name):
    from playlytics.plans import steps
    plan = getattr(steps, name)
    assert_same_rows(plan(spark, sf001), duck_for(sf001), steps.STEP_SQL[name])


def test_stream_source_matches_sql(spark, sf001):
    from playlytics.plans import steps
    assert_same_rows(steps.stream_source_records(spark, sf001), duck_for(sf001),
                     steps.STEP_SQL["stream_source"])
