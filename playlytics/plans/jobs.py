"""End-to-end batch jobs that write catalog tables.

Tables are managed tables of a database whose location the caller chooses, so that a
full rerun, a partition rebuild or a retention purge replaces or removes exactly the
table's own files through the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.functions import epoch_date
from playlytics.operators.dashboard import dashboard_cube as cube
from playlytics.operators.enrich import with_epoch_time
from playlytics.operators.quality import (ColumnCount, RulesetFailed, evaluate_ruleset,
                                          publish_results, reconcile_counts, split_dead_letters)
from playlytics.operators.recommendations import (learn_tastes, quality_on_hidden_plays, recommend,
                                                  title_plays)
from playlytics.operators.records import parse_stream_events
from playlytics.operators.replay import TEXT_FIELDS, recovered_events
from playlytics.operators.rollup import rollup_events
from playlytics.operators.titles import enrich_with_catalog, titles_not_listed
from playlytics.session import ensure_checkpoint_dir, run_folder, use_utc
from playlytics.sinks.files import write_parquet
from playlytics.sinks.tables import (append_with_schema, drop_partitions_before, replace_partitions,
                                     write_catalog_table)
from playlytics.sources import read_raw_table
from playlytics.sources.catalog import create_database, show_partitions, show_tables

PROCESSED_TABLE = "processed_events"
ROLLUP_TABLE = "user_title_daily"


def fresh_database(spark: SparkSession, location: str, prefix: str = "playback") -> str:
    """Create a uniquely named database stored under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    create_database(spark, name, location)
    return name


def processed_events(raw: DataFrame) -> DataFrame:
    """Epoch-dialect rows with ``event_timestamp`` and ``event_date``; nothing is dropped."""
    return with_epoch_time(raw, "event_ts", "event_timestamp", "event_date")


def raw_to_processed(raw: DataFrame, database: str, table: str = PROCESSED_TABLE) -> DataFrame:
    """Write raw epoch events as a date-partitioned table registered with its partitions.

    Rows with no date go to the default partition. A rerun overwrites the table.
    """
    name = f"{database}.{table}"
    out = processed_events(raw)
    return write_catalog_table(out, name, by=("event_date",)).select(*out.columns)


def daily_rollup(raw: DataFrame, database: str, table: str = ROLLUP_TABLE) -> DataFrame:
    """Roll raw ISO events up per (event_date, user, title); only the rollup is written."""
    out = rollup_events(raw)
    return write_catalog_table(out, f"{database}.{table}", by=("event_date",)).select(*out.columns)


def checked_copy(raw: DataFrame, output: str, results: str, context: str,
                 rules=(ColumnCount(">", 0),), stop_on_failure: bool = False) -> DataFrame:
    """Evaluate a ruleset, publish the outcome best effort, then copy the table unchanged
    to unpartitioned Snappy Parquet. Returns the rule outcomes."""
    outcome = evaluate_ruleset(raw, list(rules)).cache()
    publish_results(outcome, context, results)
    if stop_on_failure and outcome.where(~F.col("passed")).limit(1).count() > 0:
        raise RulesetFailed(f"quality rules failed for {context}")
    write_parquet(raw, output)
    return outcome


def backfill_dates(spark: SparkSession, table: str, raw: DataFrame, affected_raw) -> DataFrame:
    """Rebuild a processed table after a faulty run stored some rows without a date.

    ``affected_raw`` selects the raw rows the faulty run handled (a Column over raw
    columns, which the processed rows carry too). Their dates are recomputed; every
    affected date partition is rebuilt whole from the raw table, and the NULL-date
    partition keeps only rows that still have no date. Other partitions are untouched.
    """
    fixed = processed_events(raw.where(affected_raw))
    dates = fixed.where(F.col("event_date").isNotNull()).select("event_date").distinct()
    whole_dates = processed_events(raw).join(dates, "event_date", "left_semi")
    current = spark.table(table)
    still_null = (current.where(F.col("event_date").isNull() & ~affected_raw)
                  .unionByName(fixed.where(F.col("event_date").isNull())))
    rebuilt = whole_dates.unionByName(still_null).checkpoint()
    if rebuilt.where(F.col("event_date").isNull()).limit(1).count() == 0:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
                  "(event_date = '__HIVE_DEFAULT_PARTITION__')")
    replace_partitions(spark, table, rebuilt)
    return spark.table(table)


def replay_dead_letters(spark: SparkSession, dead: DataFrame, table: str, still_dead: str) -> None:
    """Appends the events recovered from dead records to a table of accepted events, and keeps
    the records of which nothing is usable, with their text, in the folder `still_dead`.

    Events are left out whose event_id the table has, and so are those without one that an
    earlier replay added, told by sequence_number and position. So a second replay adds nothing.
    """
    events = recovered_events(dead).checkpoint()
    accepted = spark.table(table)
    known = accepted.where("event_id IS NOT NULL").select("event_id")
    added = accepted.where("position IS NOT NULL").select("sequence_number", "position")
    new = events.join(known, "event_id", "left_anti").join(added, ["sequence_number", "position"], "left_anti")
    # Written out, because the table it is compared with changes.
    append_with_schema(new.select(*events.columns).checkpoint(), table, update_schema=False)
    write_parquet(dead.join(events, "sequence_number", "left_anti"), still_dead)


def purge_before(spark: SparkSession, table: str, cutoff: dt.date) -> DataFrame:
    """Drop date partitions older than ``cutoff``; keep newer dates and the NULL date."""
    drop_partitions_before(spark, table, cutoff)
    return spark.table(table)


def rows_per_partition(table_df: DataFrame) -> DataFrame:
    return table_df.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# --- plans over a raw-zone folder ---------------------------------------------------------

def _processed(spark: SparkSession, raw_dir: str, name: str) -> tuple[str, DataFrame]:
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, name))
    raw = read_raw_table(spark, raw_dir, "epoch_events")
    return database, raw_to_processed(raw, database)


def job_raw_to_processed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed events table from all epoch-dialect raw events, read back."""
    return _processed(spark, raw_dir, "raw-to-processed")[1]


def job_daily_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily user-title rollup table from all ISO-dialect raw events, read back."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "daily-rollup"))
    return daily_rollup(read_raw_table(spark, raw_dir, "player_events"), database)


def job_checked_copy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality outcome of the raw epoch table, which is then copied to Parquet."""
    use_utc(spark)
    base = run_folder(spark, "checked-copy")
    raw = read_raw_table(spark, raw_dir, "epoch_events")
    return checked_copy(raw, f"{base}/copy", f"{base}/dq-results", "raw_epoch_events_check")


def show_partitions_of_processed(spark: SparkSession, raw_dir: str) -> DataFrame:
    database, _ = _processed(spark, raw_dir, "show-partitions")
    return show_partitions(spark, f"{database}.{PROCESSED_TABLE}")


def show_tables_after_jobs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tables of a fresh database after both catalog jobs have run in it."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "show-tables"))
    raw_to_processed(read_raw_table(spark, raw_dir, "epoch_events"), database)
    daily_rollup(read_raw_table(spark, raw_dir, "player_events"), database)
    return show_tables(spark, database)


def reconcile_processed_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-date row counts of the raw table against the processed table built from it."""
    database, processed = _processed(spark, raw_dir, "reconcile")
    raw = read_raw_table(spark, raw_dir, "epoch_events")
    return reconcile_counts(raw.select(epoch_date("event_ts").alias("event_date")), processed)


RETENTION_CUTOFF = dt.date(2026, 1, 20)


def retention_purge(spark: SparkSession, raw_dir: str,
                    cutoff: dt.date = RETENTION_CUTOFF) -> DataFrame:
    """Rows per remaining date after purging partitions older than the cutoff."""
    database, _ = _processed(spark, raw_dir, "retention")
    return rows_per_partition(purge_before(spark, f"{database}.{PROCESSED_TABLE}", cutoff))


def dashboard_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard's figures as one curated table, read back."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "dashboard"), "curated")
    return write_catalog_table(cube(read_raw_table(spark, raw_dir, "player_events")), f"{database}.dashboard_cube")


def catalog_enriched_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All events with their titles' catalog data as a date-partitioned table, read back. The
    table titles_not_listed beside it names the titles that the catalog lacks."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "enriched-events"))
    events, catalog = (read_raw_table(spark, raw_dir, name) for name in ("player_events", "title_catalog"))
    write_catalog_table(titles_not_listed(events, catalog), f"{database}.titles_not_listed")
    enriched = enrich_with_catalog(events, catalog)
    return write_catalog_table(enriched, f"{database}.enriched_events", by=("event_date",)).select(*enriched.columns)


def title_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten titles for every user who played one. The run's folder also gets the learned model
    (`model`) and its quality on hidden plays (`quality`)."""
    use_utc(spark)
    base = run_folder(spark, "recommendations")
    title_plays(read_raw_table(spark, raw_dir, "player_events")).write.parquet(f"{base}/plays")
    plays = spark.read.parquet(f"{base}/plays")
    write_parquet(quality_on_hidden_plays(plays, f"{base}/model-without-hidden-plays"), f"{base}/quality")
    learn_tastes(plays, f"{base}/model")
    return recommend(spark, f"{base}/model", plays)


def dead_letter_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events recovered from the stream's dead records and appended to the accepted ones. The
    replay runs twice; the second run adds nothing."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    base = run_folder(spark, "replay")
    table = f"{fresh_database(spark, base)}.stream_events"
    good, dead = split_dead_letters(read_raw_table(spark, raw_dir, "stream_records"))
    accepted = parse_stream_events(good).select(
        "sequence_number", F.lit(None).cast("int").alias("position"), "arrival_ts", *TEXT_FIELDS, "event_ts",
        "event_date")
    write_catalog_table(accepted, table, by=("event_date",))
    for run in (1, 2):
        replay_dead_letters(spark, dead, table, f"{base}/still-dead-{run}")
    return spark.table(table).where("position IS NOT NULL").select(
        "sequence_number", "position", *TEXT_FIELDS, "event_ts")


def _job_sql() -> dict[str, str]:
    from playlytics.functions import duckdb_sql as R
    processed = (f"SELECT *, {R.epoch_ts('event_ts')} AS event_timestamp, "
                 f"{R.epoch_date('event_ts')} AS event_date FROM epoch_events")
    per_date = (f"SELECT {R.epoch_date('event_ts')} AS event_date, count(*)::BIGINT AS rows "
                f"FROM epoch_events GROUP BY 1")
    return {
        "job_raw_to_processed": processed,
        "show_partitions": f"""
SELECT DISTINCT 'event_date=' || coalesce(strftime({R.epoch_date('event_ts')}, '%Y-%m-%d'),
                                          '__HIVE_DEFAULT_PARTITION__') AS partition
FROM epoch_events""",
        "reconcile_processed_counts": f"""
SELECT event_date, rows AS raw_rows, rows AS processed_rows, 0::BIGINT AS difference
FROM ({per_date})""",
        "retention_purge": f"""
SELECT * FROM ({per_date}) WHERE event_date IS NULL OR event_date >= DATE '2026-01-20'""",
        "job_checked_copy": """
SELECT 'ColumnCount > 0' AS rule, count(*) > 0 AS passed, count(*)::BIGINT AS observed
FROM information_schema.columns WHERE table_name = 'epoch_events'""",
    }


JOB_SQL = _job_sql()
JOB_RAW_TO_PROCESSED_SQL = JOB_SQL["job_raw_to_processed"]
SHOW_PARTITIONS_SQL = JOB_SQL["show_partitions"]
RECONCILE_PROCESSED_COUNTS_SQL = JOB_SQL["reconcile_processed_counts"]
RETENTION_PURGE_SQL = JOB_SQL["retention_purge"]
JOB_CHECKED_COPY_SQL = JOB_SQL["job_checked_copy"]
