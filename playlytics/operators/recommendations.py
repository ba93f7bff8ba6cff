"""Titles that users have not played yet, recommended by what they and others played.

Plays are factored into a vector for each user and each title (alternating least squares on
implicit feedback): users who play the same titles get similar vectors, and a title's score for
a user is the product of theirs. The learned model is saved with the ids it knows, so later
runs can recommend without learning again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playlytics.operators.counts import filter_event_type
from playlytics.session import ensure_checkpoint_dir

NUMBERED = 250_000  # ids that one task numbers
BLOCK = 4096  # titles that are scored together
USERS = 16_384  # users that are scored together


def title_plays(events: DataFrame, event_type: str = "play") -> DataFrame:
    """user_id, title_id and plays, for titles that are named."""
    return filter_event_type(events, event_type).where(
        F.col("user_id").isNotNull() & F.col("title_id").isNotNull()
    ).groupBy("user_id", "title_id").agg(F.count("*").alias("plays"))


def numbered(df: DataFrame, column: str, name: str, kind: str = "int") -> DataFrame:
    """Each distinct value of `column` with a number from 0 on. Values are dealt by hash, and
    each part is numbered by itself from where the last one ended."""
    values = df.select(column).distinct()
    parts = 1 + values.count() // NUMBERED
    dealt = values.withColumn("_part", F.pmod(F.xxhash64(column), F.lit(parts)))
    begins = dealt.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", (
        F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_begin"))
    number = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return dealt.withColumn("_number", number).join(begins, "_part").select(
        column, (F.col("_begin") + F.col("_number")).cast(kind).alias(name))


def learn_tastes(plays: DataFrame, path: str, rank: int = 8, rounds: int = 10, alpha: float = 1.0,
                 regularization: float = 1.0, seed: int = 7) -> None:
    """Learns a model from `plays` (user_id, title_id, plays) and saves it in the new folder
    `path`: the factors, and the numbers under which they know users and titles."""
    numbered(plays, "user_id", "user").write.parquet(f"{path}/users")
    numbered(plays, "title_id", "title").write.parquet(f"{path}/titles")
    spark = plays.sparkSession
    known = (plays.join(spark.read.parquet(f"{path}/users"), "user_id")
             .join(spark.read.parquet(f"{path}/titles"), "title_id"))
    # A title played very often says little more than one played a few times.
    strength = known.select("user", "title", F.log1p("plays").cast("float").alias("strength"))
    als = ALS(userCol="user", itemCol="title", ratingCol="strength", implicitPrefs=True, rank=rank,
              maxIter=rounds, alpha=alpha, regParam=regularization, seed=seed, checkpointInterval=5)
    als.fit(strength).save(f"{path}/factors")


def best_unplayed(best: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each of some users the `best` titles with the highest scores among some titles,
    without those that the user played and those below the user's `least` score, if there is one.
    Of equal scores the smaller title number comes first."""

    def choose(users: pd.DataFrame, titles: pd.DataFrame) -> pd.DataFrame:
        chosen = [pd.DataFrame({"user": np.int32([]), "title": np.int32([]), "rating": np.float32([])})]
        titles = titles.sort_values("title")
        numbers, factors = titles["title"].to_numpy(), np.array(titles["features"].tolist(), "f4")
        for start in range(0, len(users) if len(titles) else 0, 256):
            some = users.iloc[start:start + 256]
            scores = np.array(some["features"].tolist(), "f4") @ factors.T
            played = np.concatenate(some["played"].tolist()).astype(numbers.dtype)
            player = np.repeat(np.arange(len(some)), some["played"].map(len))
            place = np.minimum(np.searchsorted(numbers, played), len(numbers) - 1)
            here = numbers[place] == played
            scores[player[here], place[here]] = -np.inf
            least = some["least"].to_numpy("f4", na_value=np.nan)
            unknown = np.isnan(least)
            least[unknown] = np.finfo("f4").min
            if unknown.any() and len(numbers) > best:
                last = np.partition(scores[unknown], -best, axis=1)[:, -best]
                least[unknown] = np.maximum(least[unknown], last)
            row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), len(numbers))
            order = np.lexsort((column, -scores[row, column], row))
            row, column = row[order], column[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < best
            row, column = row[first], column[first]
            chosen.append(pd.DataFrame({"user": some["user"].to_numpy()[row], "title": numbers[column],
                                        "rating": scores[row, column]}))
        return pd.concat(chosen)

    return choose


def best_in_blocks(users: DataFrame, titles: DataFrame, best: int) -> DataFrame:
    """user, title and rating: the `best` unplayed titles in each block that a row of `users` names."""
    meeting = users.select(F.col("part").alias("with_part"), F.col("block").alias("with_block")).distinct()
    met = meeting.join(titles, F.col("with_block") == F.col("block")).select(
        "with_part", "with_block", "title", "features")
    return users.groupBy("part", "block").cogroup(met.groupBy("with_part", "with_block")).applyInPandas(
        best_unplayed(best), "user int, title int, rating float")


def recommend(spark: SparkSession, path: str, plays: DataFrame, best: int = 10) -> DataFrame:
    """user_id, rank, title_id and score: for each user of `plays` the `best` titles with the
    highest scores among those that the user has not played; fewer if there are no more.

    `path` holds a saved model. Users and titles it doesn't know take no part until a model is
    learned anew. No score exceeds the product of the two vectors' lengths. So titles are put
    into blocks by length, users are scored on the longest ones first, and go on only to blocks
    that could still hold a better title than those found.
    """
    ensure_checkpoint_dir(spark)
    users, titles = (spark.read.parquet(f"{path}/{name}") for name in ("users", "titles"))
    model = ALSModel.load(f"{path}/factors")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    vectors = model.itemFactors.select(F.col("id").alias("title"), "features", length.alias("length"))
    blocks = 1 + vectors.count() // BLOCK
    vectors = vectors.repartitionByRange(blocks, F.desc("length"), "title").withColumn(
        "block", F.spark_partition_id()).checkpoint()
    played = plays.join(users, "user_id").join(titles, "title_id", "left").groupBy("user").agg(
        F.collect_set("title").alias("played"))
    known = played.join(model.userFactors.withColumnRenamed("id", "user"), "user").withColumn("length", length)
    parts = 1 + users.count() // USERS
    known = known.withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts))).checkpoint()
    start = known.withColumn("block", F.lit(0)).withColumn("least", F.lit(None).cast("float"))
    first = best_in_blocks(start, vectors, best).checkpoint()
    least = first.groupBy("user").agg(F.when(F.count("*") >= best, F.min("rating")).alias("least"))
    longest = vectors.where("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    # A little is added for rounding.
    better = F.col("least").isNull() | (F.col("length") * F.col("longest") * 1.0001 >= F.col("least"))
    more = known.join(least, "user", "left").join(F.broadcast(longest), better)
    scored = first.union(best_in_blocks(more, vectors, best))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "title"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= best).join(users, "user").join(titles, "title")
            .select("user_id", "rank", "title_id", F.col("rating").cast("double").alias("score")))


def hide_plays(plays: DataFrame, least: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(the rest of `plays`, one hidden title of each user who played `least` or more). Which
    one is hidden depends on a hash, so every run hides the same."""
    order = F.struct(F.xxhash64("user_id", "title_id", F.lit(seed)), "title_id")
    hidden = plays.groupBy("user_id").agg(F.count("*").alias("n"), F.min(order).alias("pick")).where(
        F.col("n") >= least).select("user_id", F.col("pick.title_id").alias("title_id"))
    return plays.join(hidden, ["user_id", "title_id"], "left_anti"), hidden


def quality_on_hidden_plays(plays: DataFrame, path: str, best: int = 10, **learning) -> DataFrame:
    """One row: users with a hidden title, the share whose hidden title a model learned from the
    rest recommends (found), and the share that as many random unplayed titles would find
    (by_chance). The model is saved in the new folder `path`."""
    rest, hidden = hide_plays(plays)
    learn_tastes(rest, path, **learning)
    hits = recommend(plays.sparkSession, path, rest, best).join(hidden, ["user_id", "title_id"], "left_semi")
    titles = plays.select("title_id").distinct().count()
    chance = F.least(F.lit(1.0), best / (F.lit(titles) - F.col("played")))
    users = rest.groupBy("user_id").agg(F.count("*").alias("played")).join(hidden, "user_id")
    return users.join(hits.select("user_id", F.lit(1).alias("hit")), "user_id", "left").agg(
        F.count("*").alias("users"), (F.count("hit") / F.count("*")).alias("found"),
        F.avg(chance).alias("by_chance"))
