"""A copy of the events for analysts that hides who the viewers are."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, functions as F

HIDDEN = ["event_id", "user_id", "profile_id"]
SHARED = ["event_id", "event_type", "event_timestamp", "user_id", "profile_id", "title_id", "device_type",
          "country", "position_seconds", "duration_seconds", "search_query"]


def token(column: str, key: bytes) -> F.Column:
    """The column's values as keyed digests (HMAC-SHA256), null for null.

    The key travels inside the function. As an argument of a built-in one it would be readable
    in query plans and Spark's event log.
    """
    def digests(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if value is None else hmac.digest(
            key, f"{column}:{value}".encode(), hashlib.sha256).hex())

    return F.pandas_udf(digests, "string")(column).alias(column)


def shareable_events(events: DataFrame, key: bytes, min_users: int = 10) -> DataFrame:
    """Every event, with tokens for event, user and profile ids, and without search texts that
    fewer than `min_users` users have sent, which can give a person away.

    Equal ids of a column have equal tokens, in every copy made with the same key. Without the
    key, tokens can't be computed from known ids.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes or more, or tokens could be found by trying keys")
    events = events.select(*SHARED)
    common = (events.where("search_query IS NOT NULL").groupBy("search_query")
              .agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= min_users)
              .select("search_query", F.col("search_query").alias("kept")))
    # Events without a text, most of them, stay out of the join.
    searched = events.where("search_query IS NOT NULL").join(common, "search_query", "left").withColumn(
        "search_query", F.col("kept")).select(*SHARED)
    return events.where("search_query IS NULL").union(searched).select(
        *(token(c, key) if c in HIDDEN else c for c in SHARED))
