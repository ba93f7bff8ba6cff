"""Catalog operations: registering landed files, listing tables and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def show_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of one database by qualified name (namespace, tableName, isTemporary). Spark also
    lists the session's temporary views, which belong to no database."""
    return spark.sql(f"SHOW TABLES IN {quote(database)}").where("NOT isTemporary")


def show_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Registered partitions, the default (NULL) partition included."""
    return spark.sql(f"SHOW PARTITIONS {quote(table)}")


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder found under the table's location."""
    spark.sql(f"MSCK REPAIR TABLE {quote(table)}")
    spark.catalog.refreshTable(table)


def register_external(spark: SparkSession, table: str, location: str, fmt: str,
                      schema_ddl: str | None = None, partitioned_by: list[str] = ()) -> None:
    """Declare a table over existing files; partitions stay invisible until repaired."""
    cols = f"({schema_ddl}) " if schema_ddl else ""
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)}) " if partitioned_by else ""
    spark.sql(f"CREATE TABLE {quote(table)} {cols}USING {fmt} {parts}LOCATION '{location}'")


def infer_and_register(spark: SparkSession, location: str, table: str,
                       partitioned_by: list[str], fmt: str = "json") -> DataFrame:
    """Infer one schema from all files under ``location``, register or refresh the table
    over it, and make every partition folder visible. Returns the table.

    A refresh re-infers the schema: new top-level fields appear as nullable columns, a
    field that now also holds text becomes a string column, and new folders are
    registered; the files themselves are never touched.
    """
    inferred = spark.read.format(fmt).load(location)
    data_fields = [f for f in inferred.schema.fields if f.name not in partitioned_by]
    part_fields = [inferred.schema[p] for p in partitioned_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields + part_fields)
    if spark.catalog.tableExists(table):
        current = [(f.name, f.dataType) for f in spark.table(table).schema.fields]
        if current != [(f.name, f.dataType) for f in data_fields + part_fields]:
            # New fields or a widened type (integers, then text): declare the external
            # table again with the inferred schema; its files stay where they are.
            spark.sql(f"DROP TABLE {quote(table)}")
            register_external(spark, table, location, fmt, ddl, partitioned_by)
    else:
        register_external(spark, table, location, fmt, ddl, partitioned_by)
    repair_partitions(spark, table)
    return spark.table(table)
