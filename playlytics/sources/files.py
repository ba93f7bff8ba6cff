"""File and catalog scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playlytics.functions.records import with_parsed_records
from playlytics.operators.csv_lines import clean_line, split_fields


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table stored as ``<folder>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str | list[str], header: bool = True, infer_schema: bool = True,
             schema: T.StructType | None = None, **options) -> DataFrame:
    """CSV files; header and type inference on by default, or a declared schema.
    Further reader options (such as ``recursiveFileLookup``) pass through."""
    reader = spark.read.options(**options).option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer_schema).csv(path)


def csv_fields_by_header(spark: SparkSession, path: str, columns: list[str] | None = None
                         ) -> DataFrame:
    """All data lines of the CSV files below a folder as text columns, each field under the
    name that its own file's header gives, plus ``file_path``.

    Columns are those of ``columns``, or all that any header names, in alphabetical order.
    Blank lines are skipped, missing and empty fields are NULL, surplus fields are dropped,
    and a quote left open ends with its line. Only distinct headers reach the driver.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        clean_line("value").alias("_line"), "_metadata.file_path",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("_place"))
    headers = lines.groupBy("file_path").agg(F.min(F.struct("_place", "_line")).alias("_first")).select(
        "file_path", F.col("_first._place").alias("_top"), split_fields("_first._line", True).alias("_names"))
    if columns is None:
        named = headers.select(F.explode("_names").alias("name")).where("name IS NOT NULL")
        columns = [row["name"] for row in named.distinct().orderBy("name").collect()]
    fields = lines.join(headers, "file_path").where(
        (F.col("_place") != F.col("_top")) & ~F.col("_line").rlike(r"^\s*$")).select(
        "file_path", "_names", split_fields("_line", True).alias("_fields"))

    def field(name: str) -> Column:
        at = F.array_position("_names", F.lit(name)).cast("int")
        return F.when(at > 0, F.nullif(F.try_element_at("_fields", F.nullif(at, F.lit(0))), F.lit("")))

    return fields.select(*(field(name).alias(name) for name in columns), "file_path")


# What text must look like to be read as a type; Spark's casts alone are more lenient, and
# would read a time of day as today's timestamp or the letter t as true.
TYPED_TEXT = [("bigint", r"^[+-]?\d+$"), ("double", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
              ("timestamp", r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}|$)"), ("boolean", r"^(?i:true|false)$")]


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Text columns cast to the first type that every value of the column fits, in one pass
    over the data; a column with any other value, or with none, stays text."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df

    def fits(name: str, kind: str, pattern: str) -> Column:
        fit = F.col(name).rlike(pattern) & F.col(name).try_cast(kind).isNotNull()
        return F.when(F.col(name).isNotNull(), fit)

    found = df.agg(*(F.every(fits(f"`{name}`", *typed)).alias(f"{i}_{typed[0]}")
                     for i, name in enumerate(text) for typed in TYPED_TEXT)).first()
    kinds = {name: next((kind for kind, _ in TYPED_TEXT if found[f"{i}_{kind}"]), "string")
             for i, name in enumerate(text)}
    return df.select(*(F.col(f"`{c}`").cast(kinds.get(c, df.schema[c].dataType)).alias(c) for c in df.columns))


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files below a folder, each read by its own header, whatever order its columns
    have. Columns are matched by name, those that a file lacks are NULL, and a column has one
    type that fits its values in all files, else text."""
    return with_inferred_types(csv_fields_by_header(spark, path).drop("file_path"))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet files; Hive-style folders become partition columns, and the default
    partition folder becomes NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A catalog table by qualified name, independent of the current database."""
    return spark.table(f"`{database}`.`{table}`")


def read_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                    corrupt_column: str = "corrupt_record") -> DataFrame:
    """JSON-lines files read with a declared schema; no line is lost.

    Each line is parsed on its own after trimming surrounding white space. A line that
    is not exactly one JSON object (cut off, or two objects on one line) gives a row of
    NULL fields with the line in ``corrupt_column``; Spark's own JSON reader would keep
    only the first of two objects and drop the second without notice.
    """
    parsed = with_parsed_records(spark.read.text(path), schema, "value")
    return parsed.select(*[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields],
                         F.when(~F.col("_one"), F.col("value")).alias(corrupt_column))
