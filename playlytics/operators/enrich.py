"""Derived event columns: event time, event date and normalized device."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.functions import epoch_date, epoch_time, iso_time, normalize_device, utc_date


def resolve_time_column(df: DataFrame, candidates=("event_timestamp", "event_time")) -> str:
    """Pick the event-time column by schema (not per row); fail clearly if none exists."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"no event-time column: expected one of {list(candidates)}, "
                     f"found {df.columns}")


def with_iso_time(df: DataFrame, source: str | None = None, ts: str = "event_ts",
                  date: str = "event_date") -> DataFrame:
    """Add the parsed ISO event time and its UTC date (NULL for unusable text)."""
    source = source or resolve_time_column(df)
    parsed = iso_time(F.col(source))
    return df.withColumns({ts: parsed}).withColumns({date: utc_date(F.col(ts))})


def with_epoch_date(df: DataFrame, source: str = "event_ts", date: str = "event_date") -> DataFrame:
    """Add the UTC date of epoch seconds; NULL when NULL or outside years 1 to 9999."""
    return df.withColumn(date, epoch_date(F.col(source)))


def with_epoch_time(df: DataFrame, source: str = "event_ts", ts: str = "event_timestamp",
                    date: str = "event_date") -> DataFrame:
    """Add the epoch event time as a timestamp and its UTC date."""
    return df.withColumns({ts: epoch_time(F.col(source)), date: epoch_date(F.col(source))})


def with_device_norm(df: DataFrame, source: str = "device_type",
                     target: str = "device_type_norm") -> DataFrame:
    """Normalized device, or a NULL string column when the input has no device column."""
    if source in df.columns:
        return df.withColumn(target, normalize_device(F.col(source)))
    return df.withColumn(target, F.lit(None).cast("string"))


def cast_duration(df: DataFrame, column: str = "duration_sec") -> DataFrame:
    """Cast a duration to int through double: '12.7' gives 12, text or overflow gives NULL."""
    as_double = F.col(column).try_cast("double")
    fits = as_double.between(-2147483648.0, 2147483647.0)
    return df.withColumn(column, F.when(fits, as_double.cast("int")))


def transform_raw_events(df: DataFrame, duration: str = "duration_sec") -> DataFrame:
    """Stateless clean-up shared by batch and streaming input.

    Casts ``event_ts`` to a timestamp (numbers are epoch seconds, text is ISO-8601)
    and the duration column (``duration_sec`` unless named) to int when they exist.
    """
    out = df
    if "event_ts" in out.columns:
        dtype = dict(out.dtypes)["event_ts"]
        if dtype in ("bigint", "int", "smallint", "tinyint"):
            out = out.withColumn("event_ts", epoch_time(F.col("event_ts")))
        elif dtype == "string":
            text = F.col("event_ts")
            numeric = text.rlike(r"^-?\d+$")
            out = out.withColumn("event_ts", F.when(
                numeric, epoch_time(text.try_cast("long"))).otherwise(iso_time(text)))
    if duration in out.columns:
        out = cast_duration(out, duration)
    return out


def unified_events(player: DataFrame, epoch: DataFrame) -> DataFrame:
    """Both raw dialects as one conformed table with one time column and normalized device."""
    iso_ts = iso_time(F.col("event_timestamp"))
    iso = player.select(
        F.lit("iso").alias("source"), "event_id", "user_id", "title_id", "event_type",
        "country", normalize_device("device_type").alias("device_type_norm"),
        F.col("position_seconds").cast("long").alias("position_seconds"),
        iso_ts.alias("event_ts"))
    ep = epoch.select(
        F.lit("epoch").alias("source"), F.lit(None).cast("string").alias("event_id"),
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_id"),
        F.concat(F.lit("title_"), F.col("title_id").cast("string")).alias("title_id"),
        "event_type", "country", normalize_device("device_type").alias("device_type_norm"),
        F.col("playback_position_sec").cast("long").alias("position_seconds"),
        epoch_time(F.col("event_ts")).alias("event_ts"))
    both = iso.unionByName(ep)
    return both.withColumn("event_date", utc_date(F.col("event_ts")))


def _unified_sql() -> str:
    from playlytics.functions import duckdb_sql as R
    return f"""
WITH u AS (
  SELECT 'iso' AS source, event_id, user_id, title_id, event_type, country,
         {R.device_norm()} AS device_type_norm, position_seconds,
         {R.iso_ts('event_timestamp')} AS event_ts
  FROM player_events
  UNION ALL
  SELECT 'epoch', NULL, 'user_' || user_id, 'title_' || title_id, event_type, country,
         {R.device_norm()}, playback_position_sec, {R.epoch_ts('event_ts')}
  FROM epoch_events)
SELECT *, CAST(event_ts AS DATE) AS event_date FROM u
"""


UNIFIED_EVENTS_SQL = _unified_sql()
