"""A star schema: one table of events with keys to users, titles, devices and countries.

Tables of the warehouse's database:

- user_keys, title_keys, device_keys, country_keys: a key for each value, null included. Loads
  add values and never change a key.
- titles: the title keys with the names in the catalog of the last load.
- facts: one row per event, in partitions by day of arrival. A load replaces the days it
  holds, so it must hold whole days, and a repeated load changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.functions import duckdb_sql as R, normalize_device
from playlytics.operators.counts import iso_dated
from playlytics.operators.recommendations import numbered
from playlytics.operators.viewing import event_title
from playlytics.plans.jobs import fresh_database
from playlytics.session import ensure_checkpoint_dir, run_folder, use_utc
from playlytics.sinks.tables import replace_partitions, write_catalog_table
from playlytics.sources import read_raw_table

DIMENSIONS = {"user": "user_id", "title": "title_id", "device": "device_type_norm", "country": "country"}
MEASURES = ["event_id", "event_type", "event_ts", "position_seconds", "duration_seconds"]


def matched(facts: DataFrame, dimension: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """A join on `column` in which null equals null."""
    same = facts[column].eqNullSafe(dimension[column])
    joined = facts.join(dimension, same, how)
    return joined if how == "left_anti" else joined.drop(dimension[column])


def add_keys(values: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """The table of keys, after each value of `column` that it lacks got the next free one."""
    spark = values.sparkSession
    values = values.select(column).distinct().checkpoint()  # events are read once for each dimension
    if not spark.catalog.tableExists(table):
        return write_catalog_table(numbered(values, column, key, "long"), table)
    known = spark.table(table)
    free = 1 + (known.agg(F.max(key)).first()[0] if known.limit(1).count() else -1)
    new = numbered(matched(values, known, column, "left_anti"), column, key, "long")
    new.select(column, (F.col(key) + free).alias(key)).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def load(events: DataFrame, catalog: DataFrame, database: str) -> None:
    """Loads landed events (whole days of arrival) into the warehouse. Loads run one at a time."""
    facts = iso_dated(events).select(
        *MEASURES, "user_id", "title_id", normalize_device("device_type").alias("device_type_norm"), "country",
        F.make_date("ingest_year", "ingest_month", "ingest_day").alias("arrival_date"))
    ensure_checkpoint_dir(facts.sparkSession)
    landed = facts
    for name, column in DIMENSIONS.items():
        facts = matched(facts, add_keys(landed, f"{database}.{name}_keys", column, f"{name}_key"), column)
    names = catalog.select(event_title(), "title_name")
    write_catalog_table(facts.sparkSession.table(f"{database}.title_keys").join(names, "title_id", "left"),
                        f"{database}.titles")
    facts = facts.select(*MEASURES, *(f"{name}_key" for name in DIMENSIONS), "arrival_date")
    if facts.sparkSession.catalog.tableExists(f"{database}.facts"):
        replace_partitions(facts.sparkSession, f"{database}.facts", facts, "arrival_date")
    else:
        write_catalog_table(facts, f"{database}.facts", by=("arrival_date",))


def described_facts(spark: SparkSession, database: str) -> DataFrame:
    """All facts with the values that their keys stand for."""
    facts = spark.table(f"{database}.facts")
    for name in DIMENSIONS:
        facts = facts.join(spark.table(f"{database}.{'titles' if name == 'title' else f'{name}_keys'}"), f"{name}_key")
    return facts.select(*MEASURES, "user_key", "title_key", "device_key", "country_key", "user_id", "title_id",
                        "title_name", "device_type_norm", "country")


def warehouse_star_schema(spark: SparkSession, raw_dir: str, split: dt.date = dt.date(2026, 1, 20)) -> DataFrame:
    """A new warehouse after two loads: events that arrived before `split`, then the others."""
    use_utc(spark)
    database = fresh_database(spark, run_folder(spark, "warehouse"), "warehouse")
    events, catalog = (read_raw_table(spark, raw_dir, name) for name in ("player_events", "title_catalog"))
    early = F.make_date("ingest_year", "ingest_month", "ingest_day") < F.lit(split)
    for part in (events.where(early), events.where(~early)):
        load(part, catalog, database)
    return described_facts(spark, database)


DESCRIBED_FACTS_SQL = f"""
SELECT event_id, event_type, {R.iso_ts('event_timestamp')} AS event_ts, position_seconds, duration_seconds,
       user_id, e.title_id, title_name, {R.device_norm()} AS device_type_norm, country
FROM player_events e LEFT JOIN title_catalog t ON e.title_id = 'title_' || t.title_id
"""
