"""Column expressions on hand-built rows, including the odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.functions import (epoch_date, epoch_time, iso_time, is_one_object,
                                  normalize_device, parse_object, record_keys, utc_date,
                                  utc_hour)
from playlytics.operators.enrich import (cast_duration, resolve_time_column,
                                         transform_raw_events, with_device_norm)


def test_iso_time_accepts_only_the_documented_forms(spark):
    cases = [
        ("2024-03-01T10:00:00.000001+00:00", dt.datetime(2024, 3, 1, 10, 0, 0, 1)),
        ("2024-03-01T23:30:00-02:00", dt.datetime(2024, 3, 2, 1, 30)),
        ("2024-03-01 07:00:45.5", dt.datetime(2024, 3, 1, 7, 0, 45, 500000)),
        ("2024-03-01T05:31:48Z", dt.datetime(2024, 3, 1, 5, 31, 48)),
        ("not-a-time", None), ("", None), ("NaN", None), ("1768123456", None),
        ("2024-02-30T01:00:00Z", None), ("2024-03-01T25:00:00Z", None),
        (" 2024-03-01T05:31:48Z", None), ("2024-03-01T05:31:48.1234567Z", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(iso_time("s")).collect()]
    assert got == [want for _, want in cases]


def test_dates_and_hours_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-03-01T23:30:00-02:00",)], "s string")
        row = df.select(utc_date(iso_time("s")).alias("d"),
                        F.unix_seconds(utc_hour(iso_time("s"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2024, 3, 2)
    assert row.h == int(dt.datetime(2024, 3, 2, 1, tzinfo=dt.timezone.utc).timestamp())


def test_epoch_dates(spark):
    values = [1709337599, 1709337600, -1, 0, None, 1709337600000, 253402300799, 253402300800]
    df = spark.createDataFrame([(v,) for v in values], "e bigint")
    got = [r[0] for r in df.select(epoch_date("e")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(1969, 12, 31),
                   dt.date(1970, 1, 1), None, None, dt.date(9999, 12, 31), None]
    ts = df.select(epoch_time("e")).collect()
    assert ts[2][0] == dt.datetime(1969, 12, 31, 23, 59, 59) and ts[5][0] is None


def test_device_normalization_strips_spaces_only(spark):
    df = spark.createDataFrame([(" TV ",), ("Tv",), ("\ttv",), ("mobile\xa0",), ("",), (None,)],
                               "device_type string")
    got = [r[0] for r in df.select(normalize_device("device_type")).collect()]
    assert got == ["tv", "tv", "\ttv", "mobile\xa0", "", None]


def test_missing_device_column_gives_null_strings(spark):
    df = with_device_norm(spark.createDataFrame([(1,)], "x int"))
    assert df.schema["device_type_norm"].dataType == T.StringType()
    assert df.first().device_type_norm is None


def test_time_column_is_chosen_by_schema(spark):
    assert resolve_time_column(spark.createDataFrame([("a",)], "event_time string")) == "event_time"
    with pytest.raises(ValueError):
        resolve_time_column(spark.createDataFrame([("a",)], "other string"))


def test_duration_cast(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("abc",), ("3000000000",), (None,)],
                               "duration_sec string")
    assert [r[0] for r in cast_duration(df).collect()] == [12, 12, None, None, None]


def test_shared_transform_casts_epoch_and_text(spark):
    df = spark.createDataFrame([(1709337600, "7"), (None, "x")], "event_ts bigint, duration_sec string")
    rows = transform_raw_events(df).collect()
    assert rows[0].event_ts == dt.datetime(2024, 3, 2) and rows[0].duration_sec == 7
    assert rows[1].event_ts is None and rows[1].duration_sec is None


def test_one_object_records(spark):
    # Record texts made up for the test, covering cut-off and doubled records.
    texts = ['{"a": "x", "n": 5}', '{"a": "x"}{"a": "y"}', '{"a": "x"} {"a": "y"}',
             '{"a": "x", "n": 5', '  {"a": "t"}\n', '[1]', '"s"', '{"a":"x"} junk', '{}',
             '{"a": 12, "n": "7"}', None]
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])
    rows = df.select(is_one_object("data").alias("one"), parse_object("data", schema).alias("r"),
                     record_keys("data").alias("k")).collect()
    assert [bool(r.one) for r in rows] == [True, False, False, False, True, False, False,
                                           False, True, True, False]
    assert rows[0].r.n == 5 and rows[4].r.a == "t"
    assert rows[9].r.a == "12" and rows[9].r.n is None
    assert rows[0].k == ["a", "n"] and rows[1].k is None
