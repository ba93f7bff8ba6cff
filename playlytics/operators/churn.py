"""Viewers who are about to stop watching, told from how viewers behaved in past weeks.

For each past week, the viewers active in it are known to have come back in the next one or
not. A logistic regression learns from their activity up to then, and scores today's viewers
by the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from playlytics.operators.counts import iso_dated
from playlytics.session import ensure_checkpoint_dir

WEEK = 7 * 86_400_000_000  # microseconds
FIGURES = ["recent", "total"]


def weekly_activity(events: DataFrame, as_of: dt.datetime, weeks: int) -> DataFrame:
    """user_id, week (0 for the seven days before `as_of`, 1 for those before, up to `weeks`),
    for weeks in which the user was active: recent (events in that week) and total (up to its
    end), both as logarithms, and left, whether no event follows in the next week (null for
    week 0, whose next week is not known yet)."""
    before = F.unix_micros(F.lit(as_of)) - F.unix_micros("event_ts")
    dated = iso_dated(events).select("user_id", before.alias("before")).where("before > 0")
    week = F.floor((F.col("before") - 1) / F.lit(WEEK))
    figures = [F.struct(F.lit(k).alias("week"), F.count_if(week == k).alias("recent"), F.count_if(week >= k).alias("total"),
                        (F.count_if(week == k - 1) == 0 if k else F.lit(None).cast("boolean")).alias("left"))
               for k in range(weeks + 1)]
    users = dated.groupBy("user_id").agg(F.array(*figures).alias("weeks"))
    return users.select("user_id", F.inline("weeks")).where("recent > 0").withColumns(
        {"recent": F.log("recent"), "total": F.log("total")})


def churn_risk(events: DataFrame, as_of: dt.datetime, weeks: int = 4) -> DataFrame:
    """user_id and churn_probability, the chance of no event in the seven days from `as_of`, for
    each user with an event in the seven days before. Learned from up to `weeks` earlier weeks.

    Activity is measured against the week's average viewer, so that weeks with a longer history
    behind them compare with others. Events from `as_of` on influence nothing.
    """
    ensure_checkpoint_dir(events.sparkSession)
    active = weekly_activity(events, as_of, weeks).checkpoint()  # learning reads it many times
    usual = active.groupBy("week").agg(*(F.avg(c).alias(f"usual_{c}") for c in FIGURES))
    compared = active.join(F.broadcast(usual), "week").select(  # one row for each week
        "user_id", "week", F.col("left").cast("double").alias("label"),
        *((F.col(c) - F.col(f"usual_{c}")).alias(c) for c in FIGURES))
    # One average viewer who left and one who stayed: a chance is defined even without a past.
    average = events.sparkSession.createDataFrame([(0.0, 0.0, 0.0), (1.0, 0.0, 0.0)], ["label", *FIGURES])
    known = compared.where("week > 0").select("label", *FIGURES).union(average)
    figures = VectorAssembler(inputCols=FIGURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(figures.transform(known))
    return model.transform(figures.transform(compared.where("week = 0"))).select(
        "user_id", vector_to_array("probability")[1].alias("churn_probability"))
