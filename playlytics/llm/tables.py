"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlytics.session import run_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet into a fresh shared folder and read again. What follows does
    not repeat the work, and a lost executor costs no more than its current tasks.

    Spark removes the shuffle files behind the table as soon as it is written. Otherwise
    those of all steps would fill the executors' disks until the last one.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
