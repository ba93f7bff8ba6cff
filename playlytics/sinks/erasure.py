"""Erasing users from stored tables, files included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playlytics.session import ensure_checkpoint_dir
from playlytics.sinks.tables import replace_partitions
from playlytics.sources.catalog import quote

EVERYWHERE = 1_000_000  # user ids that every task can hold at once


def one_of(dates: list, column: str = "event_date") -> Column:
    """Whether a date, which may be null, is one of `dates`."""
    known = [d for d in dates if d is not None]
    among = F.col(column).isin(known) if known else F.lit(False)
    return F.coalesce(among, F.lit(False)) | (F.col(column).isNull() if None in dates else F.lit(False))


def clear_partition(spark: SparkSession, table: str, date: str, value) -> None:
    """Removes a partition with its files. Dropping alone would leave an external table's files."""
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema
                        if f.name != date)
    literal = "NULL" if value is None else f"DATE '{value}'"
    spark.sql(f"INSERT OVERWRITE {quote(table)} PARTITION ({date} = {literal}) "
              f"SELECT {columns} WHERE false")
    name = "'__HIVE_DEFAULT_PARTITION__'" if value is None else literal
    spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({date} = {name})")


def erase_users(spark: SparkSession, users: DataFrame, tables: list[str], user: str = "user_id",
                date: str = "event_date") -> DataFrame:
    """Removes all rows of `users` from tables partitioned by `date`: table and erased, the
    number of rows removed from each.

    Dates that hold none of the users keep their files. The others, the null date included, are
    written anew without the users, and their old files are removed. Ids are compared exactly,
    and null ids match nothing. A second run finds no rows and changes nothing.
    """
    ensure_checkpoint_dir(spark)
    users = users.select(user).where(F.col(user).isNotNull()).distinct().checkpoint()
    if users.count() <= EVERYWHERE:
        users = F.broadcast(users)  # so the tables' rows stay where they are
    erased = []
    for table in tables:
        stored = spark.table(table)
        found = stored.select(date, user).join(users.withColumn("_erased", F.lit(1)), user, "left")
        hit = found.groupBy(date).agg(F.count("*").alias("rows"), F.count("_erased").alias("gone")).where(
            "gone > 0").collect()
        erased.append((table, sum(row["gone"] for row in hit)))
        left = [row[date] for row in hit if row["rows"] > row["gone"]]
        if left:
            # A dynamic overwrite replaces partitions only after all of their rows were read.
            kept = stored.where(one_of(left, date)).join(users, user, "left_anti")
            replace_partitions(spark, table, kept, date)
        for row in hit:
            if row["rows"] == row["gone"]:
                clear_partition(spark, table, date, row[date])
        spark.catalog.refreshTable(table)
    return spark.createDataFrame(erased, "table string, erased long")
