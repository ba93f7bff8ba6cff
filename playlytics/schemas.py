"""Declared schemas of the raw event dialects and of the tables the jobs write."""

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

INGEST_COLUMNS = ["ingest_year", "ingest_month", "ingest_day", "ingest_hour"]

# ISO dialect, as landed in the raw zone (one row per delivered record).
PLAYER_EVENT_FIELDS = [
    ("event_id", S), ("event_type", S), ("event_timestamp", S), ("user_id", S),
    ("profile_id", S), ("title_id", S), ("device_type", S), ("country", S),
    ("partition_key", S), ("position_seconds", L), ("duration_seconds", L),
    ("search_query", S),
]
PLAYER_EVENTS = T.StructType(
    [T.StructField(n, t, True) for n, t in PLAYER_EVENT_FIELDS]
    + [T.StructField(c, I, True) for c in INGEST_COLUMNS])

# Epoch dialect of the older producer.
EPOCH_EVENT_FIELDS = [
    ("user_id", L), ("title_id", L), ("event_type", S), ("event_ts", L),
    ("device_type", S), ("country", S), ("playback_position_sec", L),
    ("total_duration_sec", L),
]
EPOCH_EVENTS = T.StructType(
    [T.StructField(n, t, True) for n, t in EPOCH_EVENT_FIELDS]
    + [T.StructField(c, I, True) for c in INGEST_COLUMNS])

# Records read from the event stream.
STREAM_RECORDS = T.StructType([
    T.StructField("sequence_number", S, True),
    T.StructField("shard_id", S, True),
    T.StructField("partition_key", S, True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("data", S, True),
])

# One physical line of a landed CSV file.
CSV_LINES = T.StructType([
    T.StructField("file_name", S, True),
    T.StructField("line_no", L, True),
    T.StructField("line", S, True),
])

# Fields of the event record the stream carries (ISO dialect); used to judge drift.
DECLARED_EVENT_FIELDS = [
    "event_id", "event_type", "event_timestamp", "user_id", "profile_id", "title_id",
    "device_type", "country", "partition_key", "position_seconds", "duration_seconds",
    "search_query",
]

# JSON-lines event schema: text fields, then the two integer fields.
JSON_EVENT_SCHEMA = T.StructType(
    [T.StructField(n, S, True) for n in [
        "event_id", "event_type", "event_timestamp", "user_id", "profile_id", "title_id",
        "device_type", "country", "partition_key", "search_query"]]
    + [T.StructField("position_seconds", L, True), T.StructField("duration_seconds", L, True)])

# Union of both dialects as the stream may carry them.
STREAM_EVENT_SCHEMA = T.StructType(
    [T.StructField(n, S, True) for n in [
        "event_id", "event_type", "event_timestamp", "user_id", "profile_id", "title_id",
        "device_type", "country", "search_query"]]
    + [T.StructField(n, L, True) for n in [
        "position_seconds", "duration_seconds", "playback_position_sec",
        "total_duration_sec", "event_ts"]])

# Columns of the CSV export files, in their usual order.
CSV_EVENT_COLUMNS = [
    "user_id", "title_id", "event_type", "country", "device_type", "event_timestamp",
    "playback_position_sec", "total_duration_sec",
]

# Daily user-title rollup.
USER_TITLE_DAILY = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("user_id", S, True),
    T.StructField("title_id", S, True),
    T.StructField("event_count", L, True),
    T.StructField("complete_events", L, True),
    T.StructField("last_event_ts", T.TimestampType(), True),
    T.StructField("last_device_type_norm", S, True),
])
