"""Single steps of the batch and streaming jobs, each run over a whole raw table.

These expose the building blocks on their own: a scan, a sink, one projection, one
sort, the stream source and transform, and the quality ruleset and its publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playlytics.functions import completion_flag as flag
from playlytics.functions import epoch_date, iso_time, utc_date
from playlytics.functions import normalize_device as device_norm
from playlytics.functions import duckdb_sql as R
from playlytics.operators import counts
from playlytics.operators.enrich import cast_duration as cast_int
from playlytics.operators.enrich import resolve_time_column as pick_time_column
from playlytics.operators.enrich import transform_raw_events
from playlytics.operators.quality import (ColumnCount, IsComplete, RowCount, evaluate_ruleset,
                                          publish_results)
from playlytics.functions.records import with_parsed_records
from playlytics.operators.records import parse_stream_events
from playlytics.operators.rollup import rollup_events
from playlytics.plans.jobs import fresh_database, processed_events
from playlytics.session import ensure_checkpoint_dir, run_folder, use_utc
from playlytics.sinks.files import write_parquet, write_partitioned
from playlytics.sinks.tables import write_catalog_table
from playlytics.sources import read_raw_table, read_table
from playlytics.sources.catalog import quote
from playlytics.streaming.sources import record_stream, run_until_caught_up, stream_source
from playlytics.schemas import EPOCH_EVENTS


def _epoch(spark, raw_dir):
    use_utc(spark)
    return read_raw_table(spark, raw_dir, "epoch_events")


def _player(spark, raw_dir):
    use_utc(spark)
    return read_raw_table(spark, raw_dir, "player_events")


# --- scans ---------------------------------------------------------------------------

def scan_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw epoch table declared in a fresh database over its files, read by
    qualified name (independent of the current database)."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "scan-table"), "raw")
    location = f"{raw_dir.rstrip('/')}/epoch_events.parquet"
    spark.sql(f"CREATE TABLE {quote(database)}.epoch_events USING parquet "
              f"LOCATION '{location}'")
    return read_table(spark, database, "epoch_events")


def scan_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw epoch files read incrementally: each run reads only files the last committed
    run has not; a second run here finds nothing new. Returns what was read."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    base = run_folder(spark, "scan-incremental")
    for _ in range(2):
        stream = stream_source(spark, f"{raw_dir.rstrip('/')}/epoch_events*.parquet", EPOCH_EVENTS)
        q = (stream.writeStream.format("parquet").option("path", f"{base}/read")
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
        run_until_caught_up(q)
    return spark.read.schema(EPOCH_EVENTS).parquet(f"{base}/read")


# --- sinks ---------------------------------------------------------------------------

def sink_parquet(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw epoch events as unpartitioned Snappy Parquet, read back."""
    out = run_folder(spark, "sink-parquet")
    write_parquet(_epoch(spark, raw_dir), out)
    return spark.read.parquet(out)


def sink_partitioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw epoch events with their date, in date folders (NULL in the default one)."""
    out = run_folder(spark, "sink-partitioned")
    dated = _epoch(spark, raw_dir).withColumn("event_date", epoch_date("event_ts"))
    write_partitioned(dated, out)
    return spark.read.parquet(out).select(*dated.columns)


def sink_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed epoch events written and registered, with partitions, as a table."""
    database = fresh_database(spark, run_folder(spark, "sink-catalog"))
    out = processed_events(_epoch(spark, raw_dir))
    return write_catalog_table(out, f"{database}.processed_events",
                               by=("event_date",)).select(*out.columns)


def sink_compacted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Files per date folder after a compacted write: one row per date with its file
    count and rows."""
    out = run_folder(spark, "sink-compacted")
    dated = _epoch(spark, raw_dir).withColumn("event_date", epoch_date("event_ts"))
    write_partitioned(dated, out)
    back = spark.read.parquet(out).withColumn("_file", F.input_file_name())
    return back.groupBy("event_date").agg(F.countDistinct("_file").alias("files"),
                                          F.count(F.lit(1)).alias("rows"))


# --- projections and filters -----------------------------------------------------------

def epoch_to_date(spark, raw_dir):
    return _epoch(spark, raw_dir).withColumn("event_date", epoch_date("event_ts"))


def epoch_to_timestamp(spark, raw_dir):
    return transform_raw_events(_epoch(spark, raw_dir))


def resolve_time_column(spark, raw_dir):
    """Event time from whichever time column the table has (chosen by schema)."""
    events = _player(spark, raw_dir)
    name = pick_time_column(events)
    return events.select("event_id", F.lit(name).alias("time_column"),
                         iso_time(F.col(name)).alias("event_ts"))


def parse_event_time(spark, raw_dir):
    events = _player(spark, raw_dir)
    return events.withColumn("event_ts", iso_time("event_timestamp"))


def timestamp_to_date(spark, raw_dir):
    return parse_event_time(spark, raw_dir).withColumn("event_date", utc_date("event_ts"))


def completion_flag(spark, raw_dir):
    return _player(spark, raw_dir).withColumn("is_completed", flag("event_type"))


def normalize_device(spark, raw_dir):
    return _player(spark, raw_dir).withColumn("device_type_norm", device_norm("device_type"))


def cast_duration(spark, raw_dir):
    events = _player(spark, raw_dir).withColumn("duration_sec", F.col("duration_seconds"))
    return cast_int(events, "duration_sec")


def filter_event_type(spark, raw_dir):
    return counts.filter_event_type(_epoch(spark, raw_dir), "PLAY_START")


def user_title_daily(spark, raw_dir):
    return rollup_events(_player(spark, raw_dir))


def sorted_counts(spark, raw_dir):
    return counts.count_by(_player(spark, raw_dir), "country", "events")


def top_k(spark, raw_dir, k: int = 10):
    per_title = _player(spark, raw_dir).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("events"))
    return counts.top_k(per_title, "events", "title_id", k)


# --- stream source and transform ----------------------------------------------------------

def stream_source_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream records read as a stream from the oldest file, parsed, and landed."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    base = run_folder(spark, "stream-source")
    parsed = parse_stream_events(record_stream(spark, raw_dir))
    q = (parsed.writeStream.format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{base}/out")


TRANSFORM_INPUT = T.StructType([T.StructField(n, T.StringType(), True) for n in [
    "user_id", "title_id", "event_type", "event_ts", "total_duration_sec"]])


def stream_transform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The shared batch/stream transform applied to the epoch-dialect records of the
    stream, read as text: ``event_ts`` becomes a timestamp and the title runtime,
    as ``duration_sec``, an int."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    base = run_folder(spark, "stream-transform")
    parsed = with_parsed_records(record_stream(spark, raw_dir), TRANSFORM_INPUT)
    rows = parsed.where(F.col("_one") & F.array_contains("_keys", "event_ts")).select(
        "sequence_number", "_rec.user_id", "_rec.title_id", "_rec.event_type",
        "_rec.event_ts", F.col("_rec.total_duration_sec").alias("duration_sec"))
    out = transform_raw_events(rows)
    q = (out.writeStream.format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{base}/out")


# --- quality ----------------------------------------------------------------------------

EPOCH_RULESET = (ColumnCount(">", 0), RowCount(">", 0), IsComplete("user_id"),
                 IsComplete("event_ts"))


def dq_ruleset(spark, raw_dir):
    return evaluate_ruleset(_epoch(spark, raw_dir), list(EPOCH_RULESET))


def dq_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule outcomes published under a context name, read back from the results store."""
    results = run_folder(spark, "dq-results")
    outcome = dq_ruleset(spark, raw_dir)
    publish_results(outcome, "raw_epoch_events", results)
    return spark.read.parquet(results).select("context", "rule", "passed", "observed")


# --- DuckDB statements of the steps' results --------------------------------------------

def _step_sql() -> dict[str, str]:
    from playlytics.operators.rollup import USER_TITLE_DAILY_SQL
    iso = R.iso_ts("event_timestamp")
    dated = f"SELECT *, {R.epoch_date('event_ts')} AS event_date FROM epoch_events"
    t = "t"

    def duration(x: str) -> str:
        d = f"try_cast({x} AS DOUBLE)"
        return f"(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 THEN trunc({d})::INT END)"

    def epoch_text(x: str) -> str:
        return (f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') "
                f"THEN {R.epoch_ts(f'try_cast({x} AS BIGINT)')} ELSE {R.iso_ts(x)} END)")

    guarded = ", ".join(
        f"CASE WHEN one THEN {R.text_field(t, n)} END AS {n}"
        for n in ["user_id", "title_id", "event_type", "event_ts", "total_duration_sec"])
    stream_fields = (
        [f"CASE WHEN one THEN {R.text_field(t, n)} END AS {n}" for n in [
            "event_id", "event_type", "event_timestamp", "user_id", "profile_id", "title_id",
            "device_type", "country", "search_query"]]
        + [f"CASE WHEN one THEN {R.long_field(t, n)} END AS {n}" for n in [
            "position_seconds", "duration_seconds", "playback_position_sec",
            "total_duration_sec"]])
    records = (f"(SELECT *, {R.one_object(t)} AS one FROM "
               f"(SELECT *, {R.stripped()} AS t FROM stream_records))")
    return {
        "scan_table": "SELECT * FROM epoch_events",
        "scan_incremental": "SELECT * FROM epoch_events",
        "sink_parquet": "SELECT * FROM epoch_events",
        "sink_partitioned": dated,
        "sink_catalog": (f"SELECT *, {R.epoch_ts('event_ts')} AS event_timestamp, "
                         f"{R.epoch_date('event_ts')} AS event_date FROM epoch_events"),
        "epoch_to_date": dated,
        "epoch_to_timestamp":
            f"SELECT * REPLACE ({R.epoch_ts('event_ts')} AS event_ts) FROM epoch_events",
        "resolve_time_column": f"SELECT event_id, 'event_timestamp' AS time_column, "
                               f"{iso} AS event_ts FROM player_events",
        "parse_event_time": f"SELECT *, {iso} AS event_ts FROM player_events",
        "timestamp_to_date":
            f"SELECT *, {iso} AS event_ts, CAST({iso} AS DATE) AS event_date FROM player_events",
        "completion_flag": "SELECT *, CASE WHEN event_type = 'complete' THEN 1 ELSE 0 END"
                           " AS is_completed FROM player_events",
        "normalize_device":
            f"SELECT *, {R.device_norm()} AS device_type_norm FROM player_events",
        "cast_duration": f"SELECT *, {duration('duration_seconds')} AS duration_sec "
                         f"FROM player_events",
        "filter_event_type": "SELECT * FROM epoch_events WHERE event_type = 'PLAY_START'",
        "user_title_daily": USER_TITLE_DAILY_SQL,
        "sorted_counts":
            "SELECT country, count(*)::BIGINT AS events FROM player_events GROUP BY country",
        "top_k": "SELECT title_id, count(*)::BIGINT AS events FROM player_events "
                 "GROUP BY title_id ORDER BY events DESC, title_id ASC NULLS LAST LIMIT 10",
        "stream_source": f"""
SELECT sequence_number, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       {", ".join(stream_fields)},
       CASE WHEN one THEN {R.record_time(t)} END AS event_ts,
       CAST(CASE WHEN one THEN {R.record_time(t)} END AS DATE) AS event_date
FROM {records} WHERE one""",
        "stream_transform": f"""
WITH r AS (SELECT sequence_number, {guarded} FROM {records}
           WHERE one AND CASE WHEN one THEN {R.has_key(t, 'event_ts')} END)
SELECT sequence_number, user_id, title_id, event_type, {epoch_text('event_ts')} AS event_ts,
       {duration('total_duration_sec')} AS duration_sec FROM r""",
        "dq_ruleset": """
SELECT 'ColumnCount > 0' AS rule, true AS passed,
       (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'epoch_events')::BIGINT AS observed
UNION ALL SELECT 'RowCount > 0', count(*) > 0, count(*) FROM epoch_events
UNION ALL SELECT 'IsComplete "user_id"', count(*) FILTER (WHERE user_id IS NULL) = 0,
                 count(*) FILTER (WHERE user_id IS NULL) FROM epoch_events
UNION ALL SELECT 'IsComplete "event_ts"', count(*) FILTER (WHERE event_ts IS NULL) = 0,
                 count(*) FILTER (WHERE event_ts IS NULL) FROM epoch_events""",
    }


STEP_SQL = _step_sql()
STEP_SQL["dq_publish"] = (f"SELECT 'raw_epoch_events' AS context, * FROM ("
                          f"{STEP_SQL['dq_ruleset']})")

SCAN_TABLE_SQL = STEP_SQL["scan_table"]
SCAN_INCREMENTAL_SQL = STEP_SQL["scan_incremental"]
SINK_PARQUET_SQL = STEP_SQL["sink_parquet"]
SINK_PARTITIONED_SQL = STEP_SQL["sink_partitioned"]
SINK_CATALOG_SQL = STEP_SQL["sink_catalog"]
EPOCH_TO_DATE_SQL = STEP_SQL["epoch_to_date"]
EPOCH_TO_TIMESTAMP_SQL = STEP_SQL["epoch_to_timestamp"]
RESOLVE_TIME_COLUMN_SQL = STEP_SQL["resolve_time_column"]
PARSE_EVENT_TIME_SQL = STEP_SQL["parse_event_time"]
TIMESTAMP_TO_DATE_SQL = STEP_SQL["timestamp_to_date"]
COMPLETION_FLAG_SQL = STEP_SQL["completion_flag"]
NORMALIZE_DEVICE_SQL = STEP_SQL["normalize_device"]
CAST_DURATION_SQL = STEP_SQL["cast_duration"]
FILTER_EVENT_TYPE_SQL = STEP_SQL["filter_event_type"]
USER_TITLE_DAILY_SQL = STEP_SQL["user_title_daily"]
SORTED_COUNTS_SQL = STEP_SQL["sorted_counts"]
TOP_K_SQL = STEP_SQL["top_k"]
STREAM_SOURCE_SQL = STEP_SQL["stream_source"]
STREAM_TRANSFORM_SQL = STEP_SQL["stream_transform"]
DQ_RULESET_SQL = STEP_SQL["dq_ruleset"]
DQ_PUBLISH_SQL = STEP_SQL["dq_publish"]
