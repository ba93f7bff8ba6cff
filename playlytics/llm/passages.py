"""Finds passages that stand word for word in several documents, whatever surrounds them.

Of all runs of half a passage's words, some are picked by their hashes alone: of every window
of neighbouring runs the one with the least hash. Two documents that share a passage share a
whole window, so both pick the same run of it, wherever the passage stands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playlytics.llm.shingles import numbered_texts, windows
from playlytics.llm.sieve import sieve
from playlytics.llm.tables import stored


def extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def picked_runs(texts: pd.Series, min_words: int) -> pd.DataFrame:
    """For each text the places of the picked runs of words, and their numbers."""
    run = min_words // 2
    window = min_words - run + 1
    rows = []
    for words, places in numbered_texts(texts):
        whole = windows(words, run)
        for low, high in places:
            own = whole[low:high - run + 1] if high - low >= min_words else whole[:0]
            if len(own):
                least = extreme(own, window, np.minimum)
                # A run is picked if it is the least of some window that it lies in.
                edge = np.zeros(window - 1, np.uint64)
                picked = np.flatnonzero(extreme(np.concatenate([edge, least, edge]), window, np.maximum) == own)
            else:
                picked = np.empty(0, np.int64)
            rows.append((picked.astype(np.int32), own[picked].astype(np.int64)))
    return pd.DataFrame(rows, columns=["at", "run"])


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """One row for each part of a document that repeats in documents with another key: the key,
    first_word (from 0), n_words, kept_in (the least key with its beginning) and removed, false
    in that document.

    Every passage of `min_words` words or more that two documents share is found, by half as
    many of its words at least. Null texts have no words; rows without a key are left out.
    """
    @F.pandas_udf("at array<int>, run array<long>")
    def pick(texts: pd.Series) -> pd.DataFrame:
        return picked_runs(texts, min_words)

    run = min_words // 2
    picked = stored(df.where(F.col(key).isNotNull() & F.col(text).isNotNull())
                    .select(F.col(key).alias("doc"), pick(text).alias("runs")).select("doc", "runs.*"), "picked-runs")
    shared = stored(picked.select("doc", F.explode("run").alias("run")).groupBy("run").agg(
        F.min("doc").alias("kept_in"), F.max("doc").alias("last")).where("kept_in < last").drop("last"), "shared-runs")
    # Most runs stand in a single document, and are not shuffled again.
    likely = picked.select("doc", F.inline(F.arrays_zip("at", "run", sieve(shared, "run")("run").alias("likely"))))
    hits = likely.where("likely").join(shared, "run").drop("run", "likely").distinct()
    words = Window.partitionBy("doc").orderBy("at")
    fresh = F.coalesce(F.col("at") > F.lag("at").over(words) + run, F.lit(True)).cast("int")
    parts = hits.withColumn("fresh", fresh).withColumn("part", F.sum("fresh").over(words))
    return parts.groupBy("doc", "part").agg(
        F.min("at").alias("first_word"), (F.max("at") - F.min("at") + run).alias("n_words"),
        F.min_by("kept_in", "at").alias("kept_in")).select(
        F.col("doc").alias(key), "first_word", "n_words", "kept_in", (F.col("doc") != F.col("kept_in")).alias("removed"))
