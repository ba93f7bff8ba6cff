"""Households: users connected through shared viewing profiles.

Connected components of the user-profile graph by min-label propagation: each round,
every profile takes the least label of its users, every user the least label of its
profiles, and then the label of its label (pointer jumping). Rounds repeat until no
label changes; each round's labels are checkpointed to the shared checkpoint folder so
the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.session import ensure_checkpoint_dir


def household_components(events: DataFrame, user: str = "user_id",
                         profile: str = "profile_id") -> DataFrame:
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    users = events.where(F.col(user).isNotNull()).select(user).distinct()
    edges = (events.where(F.col(user).isNotNull() & F.col(profile).isNotNull())
             .select(user, profile).distinct())
    # A profile seen with one user links nobody; only shared profiles join households,
    # so the rounds run on the (usually small) graph of shared profiles.
    shared = edges.groupBy(profile).agg(F.count(F.lit(1)).alias("_users")).where(
        F.col("_users") > 1).select(profile)
    links = edges.join(shared, profile, "left_semi").checkpoint()
    labels = links.select(user).distinct().withColumn("label", F.col(user)).checkpoint()
    while True:
        per_profile = links.join(labels, user).groupBy(profile).agg(
            F.min("label").alias("label"))
        offered = links.join(per_profile, profile).groupBy(user).agg(
            F.min("label").alias("offer"))
        stepped = labels.join(offered, user, "left").select(
            user, F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        # Pointer jumping: also take the label of one's label (a user of the same
        # household), which halves the remaining distance along long chains.
        hop = stepped.select(F.col(user).alias("label"), F.col("label").alias("hop"))
        nxt = (stepped.join(hop, "label", "left")
               .select(user, F.least("label", F.coalesce("hop", "label")).alias("label"),
                       "old")
               .withColumn("changed", F.col("label") < F.col("old")).drop("old")
               .checkpoint())
        moved = nxt.where(F.col("changed")).limit(1).count()
        labels = nxt.select(user, "label")
        if moved == 0:
            break
    everyone = users.join(labels, user, "left").withColumn(
        "label", F.coalesce("label", F.col(user)))
    sizes = everyone.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return everyone.join(sizes, "label").select(
        user, F.col("label").alias("household_id"), "household_size")
