"""Parquet, JSON-lines, CSV and keyed-record writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Snappy Parquet; the catalog is untouched."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def compact_by(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows of the same partition value into few write tasks.

    The rebalance hint lets adaptive execution hash rows by the partition column, split
    a partition that is too large (a hot date) over several tasks and merge small ones,
    so each date gets a few files of sensible size rather than one file per task.
    """
    return df.hint("rebalance", *columns)


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("event_date",),
                      mode: str = "overwrite", max_records_per_file: int = 5_000_000) -> None:
    """Snappy Parquet in Hive-style folders; NULL keys go to the default partition."""
    (compact_by(df, *by).write.mode(mode).option("compression", "snappy")
     .option("maxRecordsPerFile", max_records_per_file).partitionBy(*by).parquet(path))


def write_jsonl(df: DataFrame, path: str, compression: str = "none", max_records_per_file: int = 1_000_000) -> None:
    """One JSON object per line, replacing the folder's earlier contents.

    NULL fields are left out; timestamps keep microseconds. Field names recur in every line, so
    ``compression="gzip"`` makes files several times smaller. A compressed file is read by one
    task, hence the limit on its lines; more lines go to further files.
    """
    (df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("compression", compression).option("maxRecordsPerFile", max_records_per_file).json(path))


def csv_field(c: F.Column) -> F.Column:
    """A value as a CSV field: NULL -> empty, empty text -> "", and text holding commas,
    quotes, line breaks or white space at either end quoted with doubled quotes."""
    text = c.cast("string")
    needs = (text == "") | text.rlike(r'[,"\r\n]') | text.rlike(r"^\s|\s$")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def write_csv_result(df: DataFrame, path: str) -> None:
    """A query result as one CSV file with a header row, replacing earlier results.

    The result is meant to be small (one row per group of a report), so it is written
    by a single task to give one file.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(0, ",".join(df.columns))], "_part int, value string")
    body = df.select(F.lit(1).alias("_part"),
                     F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))
    lines = header.unionByName(body).repartition(1).sortWithinPartitions("_part")
    lines.select("value").write.mode("overwrite").text(path)


def read_csv_result(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read back a file written by ``write_csv_result``: unquoted empty fields are NULL,
    quoted empty fields are empty text, and quoted values may hold line breaks."""
    schema = T._parse_datatype_string(schema_ddl)
    marked = "\0"  # Spark would read quoted empty text as NULL too
    rows = (spark.read.options(header=True, multiLine=True, escape='"', emptyValue=marked)
            .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema])).csv(path))
    return rows.select(*(F.when(F.col(f.name) == marked, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
                         for f in schema))


def keyed_records(df: DataFrame, key: str = "user_id") -> DataFrame:
    """(key, value): the key column as text, the whole row as a JSON object with NULLs
    written as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def publish_keyed_records(df: DataFrame, path: str, key: str = "user_id") -> DataFrame:
    """Write keyed records as JSON lines (one record per line), replacing earlier output.

    For a broker, write ``keyed_records(df)`` with ``df.write.format("kafka")`` instead;
    the record layout is the same.
    """
    records = keyed_records(df, key)
    records.write.mode("overwrite").json(path)
    return records


def append_stream(df: DataFrame, path: str, checkpoint: str, by: str, trigger: dict | None = None):
    """Starts a stream that appends to Parquet files partitioned by a column, exactly once. By
    default it takes what is there and ends."""
    return (df.writeStream.format("parquet").partitionBy(by).option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
