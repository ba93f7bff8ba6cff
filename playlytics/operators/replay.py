"""Events recovered from dead-lettered stream records."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from playlytics.functions import epoch_time, iso_time, utc_date
from playlytics.functions.records import with_parsed_records
from playlytics.operators.records import variant_text

TIME_FIELDS = T.StructType([T.StructField("event_timestamp", T.StringType(), True),
                            T.StructField("event_time", T.StringType(), True),
                            T.StructField("event_ts", T.LongType(), True)])
TEXT_FIELDS = ["event_id", "event_type", "user_id", "title_id"]
SPACE = " \t\n\r\v\f"


def refuse(constant: str):
    raise ValueError(f"{constant} is no JSON")


def consecutive_objects(text: str | None) -> list[str] | None:
    """The complete JSON objects that make up the text, with only white space around them, or
    None where anything else stands in it."""
    decode, found = json.JSONDecoder(parse_constant=refuse).raw_decode, []
    rest = (text or "").strip(SPACE)
    while rest:
        try:
            end = decode(rest)[1] if rest[0] == "{" else 0
        except (ValueError, RecursionError):
            end = 0
        if not end:
            return None
        found.append(rest[:end])
        rest = rest[end:].lstrip(SPACE)
    return found or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_objects(texts: pd.Series) -> pd.Series:
    return texts.map(consecutive_objects)


def recovered_events(dead: DataFrame) -> DataFrame:
    """The usable events in dead records (sequence_number, arrival_ts, data): sequence_number,
    position in the record from 1, arrival_ts, the text fields, event_ts and event_date.

    A record may hold several objects in a row. event_time stands in for an event_timestamp
    that is absent. Objects without a time are left out. Of several with one event_id the first
    stays, by arrival, sequence_number and position; those without an event_id all stay.
    """
    objects = dead.select("sequence_number", "arrival_ts", F.posexplode(split_objects("data")).alias("at", "object"))
    parsed = with_parsed_records(objects, TIME_FIELDS, "object").withColumn("_v", F.try_parse_json("_t"))

    def has(name: str) -> F.Column:
        return F.array_contains("_keys", name)

    time = (F.when(has("event_timestamp"), iso_time("_rec.event_timestamp"))
            .when(has("event_time"), iso_time("_rec.event_time")).otherwise(epoch_time("_rec.event_ts")))
    events = parsed.select("sequence_number", (F.col("at") + 1).alias("position"), "arrival_ts",
                           *(variant_text(name).alias(name) for name in TEXT_FIELDS),
                           time.alias("event_ts")).where(F.col("event_ts").isNotNull())
    order = F.struct("arrival_ts", "sequence_number", "position", *TEXT_FIELDS, "event_ts")
    first = events.where("event_id IS NOT NULL").groupBy(F.col("event_id").alias("_id")).agg(
        F.min(order).alias("first")).select("first.*").select(events.columns)
    return first.union(events.where("event_id IS NULL")).withColumn("event_date", utc_date("event_ts"))
