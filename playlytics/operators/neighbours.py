"""Each row of a user beside the one that follows it in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playlytics.functions import utc_hour


def with_next(rows: DataFrame, user: str = "user_id", time: str = "event_ts") -> DataFrame:
    """The user, `row` and `next`: the other columns of a row and of the user's next one, null
    for the last. Rows are ordered by time, then by the columns after it in their order.

    They are ordered hour by hour, and the last row of an hour is linked to the first of the
    next hour that has any, so a very active user does not go through one task.
    """
    others = [c for c in rows.columns if c not in (user, time)]
    timed = rows.select(user, utc_hour(time).alias("hour"), F.struct(time, *others).alias("row"))
    following = F.lead("row").over(Window.partitionBy(user, "hour").orderBy("row"))
    inside = timed.select(user, "row", following.alias("next")).where("next IS NOT NULL")
    hours = timed.groupBy(user, "hour").agg(F.min("row").alias("first"), F.max("row").alias("row"))
    return inside.union(hours.select(
        user, "row", F.lead("first").over(Window.partitionBy(user).orderBy("hour")).alias("next")))
