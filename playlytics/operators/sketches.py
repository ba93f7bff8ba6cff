"""Approximate aggregates that stay small at any scale.

Distinct counts use mergeable HLL sketches, so per-task partial sketches of a few KB
cross the shuffle instead of the distinct values. Quantiles use Spark's GK-based
``percentile_approx``. Heavy hitters use a per-partition Misra-Gries summary.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from playlytics.operators.counts import iso_dated
from playlytics.session import ensure_checkpoint_dir

# log2 of the HLL sketch size; 2^14 buckets give about 0.8% relative standard error, and
# small counts stay exact in the sketch's list/set modes.
HLL_LG_K = 14


def approx_distinct(column: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    return iso_dated(events).groupBy("event_date").agg(
        approx_distinct("user_id").cast("long").alias("approx_users"))


def approx_title_reach(events: DataFrame) -> DataFrame:
    """A theta sketch keeps every distinct value until it is full, so small counts are exact."""
    return events.groupBy("title_id").agg(F.theta_sketch_estimate(
        F.theta_sketch_agg("user_id", HLL_LG_K)).cast("long").alias("approx_users"))


def approx_position_quantiles(events: DataFrame, stop_type: str = "stop",
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stop positions per title.

    The rank error of ``percentile_approx`` is at most n / accuracy.
    """
    stops = events.where((F.col("event_type") == F.lit(stop_type))
                         & F.col("position_seconds").between(0, 9_999_998))
    q = F.percentile_approx("position_seconds", [0.5, 0.9], accuracy)
    return stops.groupBy("title_id").agg(F.count(F.lit(1)).alias("stops"), q.alias("q")).select(
        "title_id", "stops", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"))


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Per-partition Misra-Gries summaries, merged by summing.

    Each partition keeps at most ``counters`` keys; whenever it holds more, the
    (counters+1)-th largest count is subtracted from all. A merged estimate undercounts
    a key by at most N / (counters + 1), N being the number of rows summarized. The row
    with a NULL key carries N itself, so one pass gives both.
    """
    schema = T.StructType([T.StructField(key, T.StringType(), True),
                           T.StructField("estimate", T.LongType(), False)])

    def summarize(batches):
        kept, seen = pd.Series(dtype="int64"), 0
        for batch in batches:
            seen += len(batch)
            kept = kept.add(batch[key].value_counts(), fill_value=0)
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        keys = list(kept.index.astype(object)) + [None]
        counts = list(kept.to_numpy(dtype="int64")) + [seen]
        yield pd.DataFrame({key: keys, "estimate": pd.Series(counts, dtype="int64")})

    summaries = df.select(F.col(key).cast("string").alias(key)).mapInPandas(summarize, schema)
    return summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))


def approx_top_titles(events: DataFrame, play_type: str = "play", support: float = 0.01,
                      counters: int = 2000) -> DataFrame:
    """Titles holding at least ``support`` of all plays, with approximate play counts.

    Estimates undercount by at most N / (counters + 1); a title is reported when its
    estimate reaches support * N minus that bound, so no title at or above the support
    is missed and none below (support - 1 / (counters + 1)) * N is reported.
    """
    plays = events.where((F.col("event_type") == F.lit(play_type)) & F.col("title_id").isNotNull())
    # The merged summary is small (at most counters rows per partition); checkpoint it so
    # the total and the estimates come from a single pass over the plays.
    ensure_checkpoint_dir(events.sparkSession)
    merged = misra_gries(plays.select("title_id"), "title_id", counters).checkpoint()
    total_row = merged.where(F.col("title_id").isNull()).first()
    total = total_row["estimate"] if total_row else 0
    slack = total / (counters + 1)
    est = merged.where(F.col("title_id").isNotNull())
    return est.where(F.col("estimate") >= F.lit(support * total - slack)).select(
        "title_id", F.col("estimate").alias("approx_plays"),
        (F.col("estimate") / F.lit(max(total, 1))).cast("double").alias("share"))
