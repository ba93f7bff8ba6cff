"""CSV parsing, JSON-lines reads, CSV results, keyed records and catalog tables,
checked by exact round trips on hand-built rows."""

import datetime as dt
import gzip
import json
import os

from pyspark.sql import functions as F

from playlytics.operators.csv_lines import parse_csv_lines
from playlytics.plans.jobs import backfill_dates, fresh_database, processed_events, purge_before
from playlytics.schemas import EPOCH_EVENTS, JSON_EVENT_SCHEMA
from playlytics.sinks.files import (keyed_records, read_csv_result, write_csv_result,
                                    write_jsonl)
from playlytics.sinks.tables import append_with_schema, write_catalog_table
from playlytics.sources import read_json_lines
from playlytics.sources.catalog import (infer_and_register, register_external,
                                        repair_partitions, show_partitions)


def test_csv_lines_by_header(spark):
    header = "user_id,title_id,event_type,country,device_type,event_timestamp,playback_position_sec,total_duration_sec"
    other = "event_type,user_id,title_id,country,device_type,event_timestamp,total_duration_sec,playback_position_sec"
    # CSV lines made up for the test: BOM, CR, quotes, NULL text, short and long rows.
    lines = [
        ("a.csv", 1, "﻿" + header + "\r"),
        ("a.csv", 2, 'u1,t1,play,IN,"tv, living room",2024-03-01T10:00:00Z,12,3600\r'),
        ("a.csv", 3, 'u2,t2,stop,,"say ""hi""",NULL,12.5,-3'),
        ("a.csv", 4, "u3,t3,play,IN,tv"),
        ("a.csv", 5, ""),
        ("a.csv", 6, "u4,t4,play,IN,tv,x,1,2,3"),
        ("b.csv", 1, other),
        ("b.csv", 2, "seek,u9,t9,US,web,2024-03-01 10:00:00,100,7"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows, rejects = parse_csv_lines(df)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()}
    assert got == {
        ("a.csv", 2): ("u1", "t1", "play", "IN", "tv, living room", "2024-03-01T10:00:00Z", 12, 3600),
        ("a.csv", 3): ("u2", "t2", "stop", None, 'say "hi"', "NULL", None, -3),
        ("b.csv", 2): ("u9", "t9", "seek", "US", "web", "2024-03-01 10:00:00", 7, 100),
    }
    assert sorted(r.line_no for r in rejects.collect()) == [4, 6]


def test_json_lines_keep_corrupt_lines(spark, tmp_path):
    # Lines made up for the test: a cut-off record and two objects on one line.
    lines = ['{"event_id": "a", "position_seconds": 5}', '{"event_id": "b", "position_seconds": "5"}',
             '{"event_id": "c"}{"event_id": "d"}', '{"event_id": "e", ', '  {"event_id": 7}  ']
    path = tmp_path / "in.jsonl"
    path.write_text("\n".join(lines) + "\n")
    rows = read_json_lines(spark, str(path), JSON_EVENT_SCHEMA).collect()
    assert [(r.event_id, r.position_seconds, r.corrupt_record) for r in rows] == [
        ("a", 5, None), ("b", None, None), (None, None, lines[2]), (None, None, lines[3]),
        ("7", None, None)]


def test_jsonl_round_trip_and_replace(spark, tmp_path):
    # Text made up for the test: tabs, emoji and a long value.
    rows = [("x\ty", "😀 ok", 3), (None, "a" * 5000, None)]
    df = spark.createDataFrame(rows, "a string, b string, n bigint")
    out = str(tmp_path / "jsonl")
    write_jsonl(df, out)
    write_jsonl(df, out)
    back = spark.read.schema(df.schema).json(out).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    for name in os.listdir(out):
        if name.endswith(".json"):
            for line in open(os.path.join(out, name), encoding="utf-8"):
                json.loads(line)


def test_csv_result_keeps_null_apart_from_empty(spark, tmp_path):
    rows = [(None, 1), ("", 2), (" UK", 3), ("a,b", 4), ('q"x', 5), ("IN", 6),
            ('two\nlines,\n"quoted"', 7), ("a\\b", 8)]
    df = spark.createDataFrame(rows, "country string, events bigint")
    out = str(tmp_path / "result")
    write_csv_result(df, out)
    write_csv_result(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".txt"))
    assert text.splitlines()[0] == "country,events"
    back = read_csv_result(spark, out, "country string, events bigint").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_keyed_records_round_trip(spark):
    rows = [(1, None, "PLAY_START", 1709337600, "tv", None, 0, 10, 2024, 3, 1, 0)]
    df = spark.createDataFrame(rows, EPOCH_EVENTS)
    rec = keyed_records(df).first()
    assert rec.key == "1"
    value = json.loads(rec.value)
    assert value["title_id"] is None and value["event_ts"] == 1709337600
    parsed = spark.createDataFrame([(rec.value,)], "v string").select(
        F.from_json("v", EPOCH_EVENTS).alias("r")).select("r.*").first()
    assert tuple(parsed) == rows[0]


def _epoch_rows():
    # Epoch rows made up for the test: NULL, milliseconds, 0, -1 and three dates.
    ts = [1709337600, 1709424000, 1709510400, None, 1709337600000, 0, -1, 1709424000]
    return [(i, 7, "PLAY_START", t, "tv", "IN", 0, 10, 2024, 3, 10 if i % 2 else 9, 0)
            for i, t in enumerate(ts)]


def test_retention_purge_drops_old_partitions_and_files(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    raw = spark.createDataFrame(_epoch_rows(), EPOCH_EVENTS)
    table = f"{db}.processed_events"
    write_catalog_table(processed_events(raw), table, by=("event_date",))
    purge_before(spark, table, dt.date(2024, 3, 2))
    again = purge_before(spark, table, dt.date(2024, 3, 2))
    dates = sorted((r.event_date for r in again.select("event_date").distinct().collect()),
                   key=str)
    assert dates == [dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4), None]
    folders = os.listdir(tmp_path / "db" / "processed_events")
    assert "event_date=2024-03-01" not in folders and "event_date=1970-01-01" not in folders
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders


def test_backfill_rebuilds_only_affected_dates(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    raw = spark.createDataFrame(_epoch_rows(), EPOCH_EVENTS)
    faulty = F.col("ingest_day") == 10
    good = processed_events(raw)
    broken = good.withColumns({"event_timestamp": F.when(~faulty, F.col("event_timestamp")),
                               "event_date": F.when(~faulty, F.col("event_date"))})
    table = f"{db}.processed_events"
    write_catalog_table(broken, table, by=("event_date",))
    root = tmp_path / "db" / "processed_events"
    untouched = root / "event_date=2024-03-04"
    before = sorted(os.listdir(untouched))
    out = backfill_dates(spark, table, raw, faulty).select(*good.columns)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, good.collect()), key=str)
    assert sorted(os.listdir(untouched)) == before
    parts = [r[0] for r in show_partitions(spark, table).collect()]
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in parts


def test_schema_update_append(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    first = spark.createDataFrame([("a", "play")], "event_id string, event_type string")
    second = spark.createDataFrame([("b", "stop", 900)], "event_id string, event_type string,"
                                                          " bitrate_kbps bigint")
    wide = f"{db}.wide"
    write_catalog_table(first, wide)
    got = append_with_schema(second, wide).collect()
    assert sorted(map(tuple, got)) == [("a", "play", None), ("b", "stop", 900)]
    narrow = f"{db}.narrow"
    write_catalog_table(first, narrow)
    got = append_with_schema(second, narrow, update_schema=False)
    assert got.columns == ["event_id", "event_type"] and got.count() == 2


def test_repair_and_refresh(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    loc = str(tmp_path / "events")
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, None)], "n bigint, event_date date")
    df.write.partitionBy("event_date").parquet(loc)
    table = f"{db}.t"
    register_external(spark, table, loc, "parquet", "n bigint, event_date date", ["event_date"])
    assert spark.table(table).count() == 0
    repair_partitions(spark, table)
    repair_partitions(spark, table)
    assert spark.table(table).count() == 2
    spark.createDataFrame([(3, dt.date(2024, 3, 5))], "n bigint, event_date date").write.mode(
        "append").partitionBy("event_date").parquet(loc)
    repair_partitions(spark, table)
    assert spark.table(table).count() == 3


def test_infer_and_register_refresh(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    loc = tmp_path / "raw"
    first = loc / "ingest_year=2024" / "ingest_hour=1"
    first.mkdir(parents=True)
    (first / "a.json").write_text('{"id": 1, "name": "x"}\n{"id": 2}\n')
    table = f"{db}.raw"
    got = infer_and_register(spark, str(loc), table, ["ingest_year", "ingest_hour"])
    assert got.count() == 2 and dict(got.dtypes)["id"] == "bigint"
    second = loc / "ingest_year=2024" / "ingest_hour=2"
    second.mkdir(parents=True)
    (second / "b.json").write_text('{"id": "3", "extra": true}\n')
    got = infer_and_register(spark, str(loc), table, ["ingest_year", "ingest_hour"])
    assert got.count() == 3 and "extra" in got.columns
    assert dict(got.dtypes)["id"] == "string"
    assert sorted(r.id for r in got.collect()) == ["1", "2", "3"]


def _plan_text(spark, df) -> str:
    name = "plan_probe"
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]


def test_date_filter_prunes_partition_folders(spark, tmp_path):
    from playlytics.operators.counts import events_on_partition
    from playlytics.sinks.files import write_partitioned
    from playlytics.sources import read_parquet
    raw = spark.createDataFrame(_epoch_rows(), EPOCH_EVENTS)
    loc = str(tmp_path / "events")
    write_partitioned(processed_events(raw).drop("event_timestamp"), loc)
    scan = read_parquet(spark, loc)
    assert scan.count() == len(_epoch_rows())
    assert scan.where(F.col("event_date").isNull()).count() == 2
    day = events_on_partition(scan, dt.date(2024, 3, 3))
    plan = _plan_text(spark, day)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert day.count() == 2


def test_scans_push_filters_and_prune_columns(spark, sf001):
    from playlytics.plans import reports
    plan = _plan_text(spark, reports.top_titles(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,PLAY_START)]" in plan
    assert "ReadSchema: struct<title_id:bigint,event_type:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_backfill_clears_the_null_partition_when_no_row_stays_undated(spark, tmp_path):
    db = fresh_database(spark, str(tmp_path / "db"))
    # Epoch rows made up for the test: all have valid times; day-10 rows were broken.
    rows = [(i, 7, "PLAY_START", 1709337600 + 86400 * (i % 3), "tv", "IN", 0, 10, 2024, 3,
             10 if i % 2 else 9, 0) for i in range(6)]
    raw = spark.createDataFrame(rows, EPOCH_EVENTS)
    faulty = F.col("ingest_day") == 10
    good = processed_events(raw)
    broken = good.withColumns({"event_timestamp": F.when(~faulty, F.col("event_timestamp")),
                               "event_date": F.when(~faulty, F.col("event_date"))})
    table = f"{db}.processed_events"
    write_catalog_table(broken, table, by=("event_date",))
    out = backfill_dates(spark, table, raw, faulty).select(*good.columns)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, good.collect()), key=str)
    parts = [r[0] for r in show_partitions(spark, table).collect()]
    assert not any("__HIVE_DEFAULT_PARTITION__" in p for p in parts)
    assert "event_date=__HIVE_DEFAULT_PARTITION__" not in os.listdir(tmp_path / "db" / "processed_events")


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.csv").write_text("user_id,event_type\nu1,play\nu2,stop\n")
    (tmp_path / "a" / "2.csv").write_text("event_type,user_id\nseek,u3\n")
    from playlytics.sources.files import read_csv_by_header
    rows = read_csv_by_header(spark, str(tmp_path)).select("user_id", "event_type").collect()
    assert sorted(map(tuple, rows)) == [("u1", "play"), ("u2", "stop"), ("u3", "seek")]


def test_csv_column_types_fit_the_values_of_all_files(spark, tmp_path):
    # Files made up for the test: the second one holds a time that is none, an open quote,
    # a short line, a surplus field, a byte-order mark and carriage returns.
    (tmp_path / "1.csv").write_text("n,at,seen,x\n1,2026-01-05T10:00:00Z,2026-01-05 10:00:00,1.5\n\n")
    (tmp_path / "2.csv").write_text(
        '\ufeffseen,at,n\r\n2026-01-06T00:00:00+02:00,2026-13-45T99:61:00,2,7\r\n,"a,b\r\n')
    from playlytics.sources.files import read_csv_by_header
    df = read_csv_by_header(spark, str(tmp_path))
    assert dict(df.dtypes) == {"at": "string", "n": "bigint", "seen": "timestamp", "x": "double"}
    rows = df.select("n", "at", F.unix_seconds("seen").alias("seen"), "x").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "2026-01-05T10:00:00Z", 1767607200, 1.5), (2, "2026-13-45T99:61:00", 1767650400, None),
        (None, "a,b", None, None)]


def test_csv_quotes(spark):
    # Lines made up for the test: an unclosed quote, a quoted empty field, many quotes.
    many = '"' + '""' * 10_000 + '"'
    lines = spark.createDataFrame([("f", 1, "user_id,event_type"), ("f", 2, 'u1,"play'), ("f", 3, 'u2,""'),
                                   ("f", 4, f"u3,{many}")], "file_name string, line_no long, line string")
    rows, rejects = parse_csv_lines(lines)
    assert {r["line_no"]: r["event_type"] for r in rows.collect()} == {3: None, 4: '"' * 10_000}
    assert [r["line_no"] for r in rejects.collect()] == [2]
