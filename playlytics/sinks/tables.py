"""Catalog-registered tables: full writes, schema-widening appends, partition rebuilds
and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.sinks.files import compact_by
from playlytics.sources.catalog import quote


def write_catalog_table(df: DataFrame, table: str, path: str | None = None,
                        by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write Snappy Parquet and register it, with its partitions, as ``table``.

    Without ``path`` the table is managed and lives under its database's location; with
    it the table is external. An overwrite replaces the table's contents, so a full
    rerun never duplicates rows.
    """
    spark = df.sparkSession
    out = compact_by(df, *by) if by else df
    writer = out.write.mode(mode).format("parquet").option("compression", "snappy")
    if path:
        writer = writer.option("path", path)
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_with_schema(df: DataFrame, table: str, update_schema: bool = True) -> DataFrame:
    """Append rows to a registered table whose schema may lack some of their columns.

    With ``update_schema`` the missing columns are first added to the table as nullable
    columns; without it the rows are cut down to the table's columns. Rows are matched
    to columns by name; table columns the rows lack are filled with NULL.
    """
    spark = df.sparkSession
    current = spark.table(table).schema
    known = {f.name for f in current.fields}
    new = [f for f in df.schema.fields if f.name not in known]
    if new and update_schema:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
        current = spark.table(table).schema
    aligned = df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in current.fields])
    aligned.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_partitions(spark: SparkSession, table: str, rebuilt: DataFrame,
                       date: str = "event_date") -> None:
    """Overwrite exactly the date partitions present in ``rebuilt``; others stay as they are.

    Dynamic partition overwrite only rewrites partitions that receive rows, so a date
    with no rebuilt rows is left alone.
    """
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        cols = spark.table(table).columns
        compact_by(rebuilt.select(*cols), date).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(table)


def drop_partitions_before(spark: SparkSession, table: str, cutoff: dt.date,
                           date: str = "event_date") -> list[str]:
    """Drop, from catalog and storage, every date partition older than ``cutoff``.

    The NULL-date partition is kept. The partition list comes from the catalog, one row
    per partition, so only the old partitions' names reach the driver.
    """
    parts = spark.sql(f"SHOW PARTITIONS {quote(table)}")
    prefix = f"{date}="
    old = (parts.where(F.col("partition").startswith(prefix))
           .withColumn("_d", F.try_to_date(F.substring("partition", len(prefix) + 1, 10)))
           .where(F.col("_d") < F.lit(cutoff)).select("_d").collect())
    dropped = []
    for row in old:
        day = row["_d"].isoformat()
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({date} = DATE '{day}') "
                  "PURGE")
        dropped.append(day)
    spark.catalog.refreshTable(table)
    return dropped
