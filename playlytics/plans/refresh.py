"""Jobs between named tables: each rerun replaces the contents of one table the user chooses.

    spark-submit -m playlytics.plans.refresh raw_to_processed raw.epoch_events \\
        analytics.processed_events /data/processed/events
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.operators.quality import ColumnCount, RulesetFailed, evaluate_ruleset
from playlytics.operators.rollup import rollup_events
from playlytics.plans.jobs import processed_events
from playlytics.sinks.tables import write_catalog_table
from playlytics.sources.catalog import create_database
from playlytics.sources.files import csv_fields_by_header


def checked(raw: DataFrame, rules=(ColumnCount(">", 0),)) -> DataFrame:
    """`raw` unchanged, if it keeps all rules."""
    broken = [row["rule"] for row in evaluate_ruleset(raw, list(rules)).where("NOT passed").collect()]
    if broken:
        raise RulesetFailed(f"quality rules failed: {', '.join(broken)}")
    return raw


# What each job makes of its source, and the columns it partitions the target by.
JOBS = {
    "raw_to_processed": (processed_events, ("event_date",)),
    "daily_rollup": (rollup_events, ("event_date",)),
    "checked_copy": (checked, ()),
}


def refresh_table(spark: SparkSession, job: str, source: str, target: str, path: str) -> DataFrame:
    """Runs a job from the table `source` onto the table `target`, stored at `path`, and returns it.

    Both are named `database.table`; the target's database and table are created if missing.
    The target holds what the job makes of the source now and nothing of earlier runs, also
    no dates that the source no longer has. Nothing else is written.
    """
    if source == target:
        raise ValueError(f"{source} can't be refreshed from itself")
    transform, partitions = JOBS[job]
    create_database(spark, target.rpartition(".")[0])
    result = transform(spark.table(source))
    return write_catalog_table(result, target, path, partitions).select(*result.columns)


def register_csv_files(spark: SparkSession, location: str, table: str, columns: list[str],
                       partition: str = "ingest_date") -> DataFrame:
    """Registers all CSV files below a folder as one catalog table that can be queried by column
    name, and returns it. A refresh shows files landed since.

    Files order their columns differently, which no table over the files themselves can follow.
    So the table holds their fields, as text, each under the name its own file's header gives.
    It is partitioned by a date taken from the folder `<partition>=...`, null without one.
    """
    rows = csv_fields_by_header(spark, location, columns)
    folder = F.regexp_extract("file_path", f"/{partition}=([^/]+)/", 1)
    dated = rows.withColumn(partition, F.try_to_date(F.try_url_decode(folder), "yyyy-MM-dd")).drop("file_path")
    return write_catalog_table(dated, table, by=(partition,)).select(*columns, partition)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="playlytics.plans.refresh", description=refresh_table.__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    for name in ("source", "target", "path"):
        parser.add_argument(name)
    args = parser.parse_args(argv)
    from playlytics.session import SESSION_DEFAULTS, use_utc
    builder = SparkSession.builder.appName(f"playlytics-{args.job}").config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    refresh_table(use_utc(builder.getOrCreate()), args.job, args.source, args.target, args.path)


if __name__ == "__main__":
    main()
