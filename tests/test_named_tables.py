"""Jobs onto named tables, erasure and the replay of dead letters."""

import datetime as dt
import json
import os
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from playlytics.operators.replay import consecutive_objects
from playlytics.plans.jobs import dead_letter_replay, fresh_database
from playlytics.plans.refresh import refresh_table
from playlytics.sinks.erasure import erase_users
from playlytics.sinks.tables import write_catalog_table
from playlytics.sources import read_raw_table
from playlytics.sources.catalog import show_tables


def rows(df):
    return Counter(map(str, df.collect()))


def files(path):
    return {os.path.join(at, f) for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("job,table", [("raw_to_processed", "epoch_events"), ("daily_rollup", "player_events"),
                                       ("checked_copy", "epoch_events")])
def test_reruns_replace_the_named_table(spark, odd, tmp_path, job, table):
    from playlytics.plans.refresh import JOBS
    raw = read_raw_table(spark, odd, table)
    source = f"{fresh_database(spark, str(tmp_path / 'raw'))}.source"
    database = f"named_{uuid.uuid4().hex[:8]}"
    for part in ("ingest_day < 12", "ingest_day >= 12", "ingest_day >= 12"):
        write_catalog_table(raw.where(part), source)
        refresh_table(spark, job, source, f"{database}.result", str(tmp_path / "out"))
        assert rows(spark.table(f"{database}.result").select(*JOBS[job][0](raw).columns)) == rows(
            JOBS[job][0](raw.where(part)))
    assert [r.tableName for r in show_tables(spark, database).collect()] == ["result"]
    with pytest.raises(ValueError):
        refresh_table(spark, job, source, source, str(tmp_path / "out"))


def test_listing_leaves_out_temporary_views(spark, tmp_path):
    database = fresh_database(spark, str(tmp_path / "db"))
    write_catalog_table(spark.range(1), f"{database}.own")
    spark.range(1).createOrReplaceTempView("passing_view")
    try:
        assert [tuple(r) for r in show_tables(spark, database).collect()] == [(database, "own", False)]
    finally:
        spark.catalog.dropTempView("passing_view")


def test_erased_users_leave_no_file_and_other_dates_stay(spark, tmp_path):
    # Events made up for the test: three dated days and one without a date.
    data = [(user, day and f"2026-01-0{day}T10:00:00Z", n) for day, users in
            [(1, "abc"), (2, "aa"), (3, "bc"), (None, "ab"), (4, "a")] for n, user in enumerate(users)]
    events = spark.createDataFrame(data, "user_id string, event_timestamp string, n int").withColumn(
        "event_date", F.to_date(F.substring("event_timestamp", 1, 10)))
    for path in (None, str(tmp_path / "external")):
        database = fresh_database(spark, str(tmp_path / uuid.uuid4().hex))
        table = f"{database}.events"
        write_catalog_table(events, table, path, by=("event_date",))
        folder = path or spark.sql(f"DESCRIBE EXTENDED {table}").where(
            "col_name = 'Location'").first()["data_type"].removeprefix("file:")
        before = files(folder)
        users = spark.createDataFrame([("a",), ("A",), (None,)], "user_id string")
        assert erase_users(spark, users, [table]).first().erased == 5
        assert rows(spark.table(table).select(*events.columns)) == rows(events.where("user_id <> 'a'"))
        left = files(folder)
        assert {f for f in before if "2026-01-03" in f} <= left
        assert set(spark.read.parquet(*left).select("user_id").distinct().toPandas()["user_id"]) == {"b", "c"}
        assert erase_users(spark, users, [table]).first().erased == 0
        assert files(folder) == left


@pytest.mark.parametrize("everywhere", [1_000_000, 0])
def test_erasing_copies_no_other_rows_aside(spark, tmp_path, monkeypatch, everywhere):
    monkeypatch.setattr("playlytics.sinks.erasure.EVERYWHERE", everywhere)
    # Events made up for the test: 2,000 users on two days, one of them alone on a third.
    events = spark.range(6000).selectExpr(
        "concat('u', id % 2000) AS user_id", "repeat(sha2(string(id), 256), 20) AS note",
        "date_add(DATE '2026-01-01', int(id % 2)) AS event_date").union(
        spark.sql("SELECT 'u1', 'alone', DATE '2026-01-03'"))
    table = f"{fresh_database(spark, str(tmp_path / 'db'))}.events"
    write_catalog_table(events, table, by=("event_date",))
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names)

    before = stored()
    assert erase_users(spark, events.where("user_id IN ('u1', 'u2')").select("user_id"), [table]).first().erased == 7
    assert stored() - before < 100_000
    assert rows(spark.table(table).select(*events.columns)) == rows(events.where("user_id NOT IN ('u1', 'u2')"))
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2


def test_texts_are_split_into_whole_objects():
    assert consecutive_objects(' {"a": 1}\n{"b": "}{"} ') == ['{"a": 1}', '{"b": "}{"}']
    for text in [None, "", " ", '{"a": 1', '{"a": 1} x', '[{"a": 1}]', '{"a": NaN}', '{"a":1}]{"b":2}', '1']:
        assert consecutive_objects(text) is None


def test_replay_adds_each_recovered_event_once(spark, tmp_path):
    # Stream records made up for the test.
    time = "2026-01-05T10:00:00Z"
    texts = [json.dumps({"event_id": "known", "event_timestamp": time}),
             '{"event_id":"known","event_time":"%s"}{"event_id":"two","user_id":7,"event_ts":1767607200}' % time,
             '{"event_id":"two","event_time":"%s"}' % time, '{"event_type":"play","event_time":"%s"}' % time,
             '{"event_type":"play","event_time":"%s"}' % time, '{"event_id":"cut', '{"event_id":"no-time"}',
             '{"event_id":"bad","event_timestamp":null,"event_time":"%s"}' % time,
             '{"event_id":"x","event_time":"%s"}] {"event_id":"y"}' % time]
    spark.createDataFrame([(f"{i:03}", text) for i, text in enumerate(texts)], "sequence_number string, data string"
                          ).withColumn("arrival_ts", F.timestamp_seconds(F.lit(1767607200))
                          ).write.parquet(str(tmp_path / "stream_records.parquet"))
    found = dead_letter_replay(spark, str(tmp_path)).collect()
    assert sorted((r.sequence_number, r.position, r.event_id, r.user_id) for r in found) == [
        ("001", 2, "two", "7"), ("003", 1, None, None), ("004", 1, None, None)]


def has_time(own):
    """Whether a recovered object has a usable time."""
    name = next((k for k in ("event_timestamp", "event_time") if k in own), None)
    if name is None:
        return isinstance(own.get("event_ts"), int) and -62135596800 <= own["event_ts"] <= 253402300799
    text = str(own[name])
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text):
        return False
    try:
        return bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False
