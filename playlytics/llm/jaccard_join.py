"""Joins documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

All shingles are ordered from rare to frequent. Two similar sets share one shingle at
least among the first of each, its prefix, and L of them if the prefixes are longer by
L - 1. Each document takes the length at which looking up its prefix and comparing the
documents found costs least, by the number of documents that hold its shingles: where a
prefix meets many documents, a longer one with more shared shingles leaves few to compare.

Equal sets are joined first, so copies take part once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from playlytics.llm.links import linked_classes, shared_keys
from playlytics.llm.shingles import distinct, shingle_sets, similar
from playlytics.llm.tables import stored

MOST = 16  # shared shingles asked for at most
COMPARE = 200  # cost of comparing two documents, in looked up prefix entries
FREQUENT = 1 << 18  # shingles told apart by their frequency at most
COUNTED, OFTEN = 1 << 21, 3  # shingles counted together, and the least count kept of each


def found_often(values: np.ndarray) -> pd.DataFrame:
    """The shingles that stand OFTEN or more times in `values`, and how many times. Sorts
    `values` in place and takes little memory besides, as most shingles are rare."""
    values.sort()
    often = distinct(values[OFTEN - 1:][values[OFTEN - 1:] == values[:1 - OFTEN]])
    counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
    return pd.DataFrame({"shingle": often.astype(np.int64), "n": counts})


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in rising order, and a level for each that rises with its
    count. All texts are counted, some COUNTED shingles at a time; counts below OFTEN in such
    a block are let go. At most FREQUENT shingles can reach the count asked for."""
    def count(batches):
        held, size = np.empty(2 * COUNTED, np.uint64), 0
        for own in shingle_sets(text for batch in batches for text in batch["text"]):
            if size + len(own) > len(held):
                held = np.append(held[:size], np.empty(len(own), np.uint64))
            held[size:size + len(own)] = own
            size += len(own)
            if size >= COUNTED:
                yield found_often(held[:size])
                size = 0
        if size:
            yield found_often(held[:size])

    counts = stored(texts.mapInPandas(count, "shingle long, n long").groupBy("shingle")
                    .agg(F.sum("n").alias("n")), "shingle-counts")
    least = max((counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT, OFTEN)
    often = counts.where(F.col("n") >= least).toPandas()
    found = often["shingle"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(found)
    levels = 1 + np.log2(often["n"].to_numpy(np.float64) / least).astype(np.uint64)
    return found[order], levels[order]


def with_prefixes(df: DataFrame, often: tuple[np.ndarray, np.ndarray], text: str) -> DataFrame:
    """`df` with the number of shingles, a digest of the set and its longest prefix."""
    frequent = np.append(often[0], np.uint64(2 ** 64 - 1))
    levels = np.append(often[1], np.uint64(0))

    @F.pandas_udf("n long, digest binary, prefix array<long>")
    def prefix(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for own in shingle_sets(texts):
            n = len(own)
            length = min(n, n - (80 * n + 99) // 100 + MOST)
            # The frequency leads, so the order is the same for all documents.
            at = np.searchsorted(frequent, own)
            level = np.where(frequent[at] == own, levels[at], np.uint64(0))
            order = level << np.uint64(57) | own >> np.uint64(7)
            rows.append((n, hashlib.md5(own.tobytes()).digest(),
                         np.sort(order)[:length].astype(np.int64)))
        return pd.DataFrame(rows, columns=["n", "digest", "prefix"])

    return df.withColumn("set", prefix(text)).select("*", "set.*").drop("set", text)


def with_needs(entries: DataFrame) -> DataFrame:
    """Chooses how many shared shingles each document needs, and cuts its prefix to fit."""
    entries = entries.repartition("item")  # for both the costs and the join
    must = F.ceil(F.col("size") * 80 / 100)
    short = F.col("size") - must  # entries before the last one of the shortest prefix
    found = [F.sum(F.when(F.col("at") < short + k, F.col("held") - 1).otherwise(0)).alias(f"found_{k}")
             for k in range(1, MOST + 1)]
    costs = [F.struct((F.col(f"found_{k}") * (1 + COMPARE / k)).alias("cost"), F.lit(k).alias("need"))
             for k in range(1, MOST + 1)]
    needs = entries.groupBy("item").agg(F.min("size").alias("_size"), *found).select(
        "item", F.least(F.array_min(F.array(*costs))["need"], F.ceil(F.col("_size") * 80 / 100)).alias("need"))
    return entries.join(needs, "item").where(F.col("at") < short + F.col("need")).drop("held")


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `df`: the key, n_shingles, and component_id, the least key that its
    links reach, itself included.

    Documents of fewer than five words are one shingle; those without words link with
    nothing, nor do rows without a key. Rows with the same key are one document.
    """
    texts = df.select(F.col(key).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = stored(with_prefixes(texts, frequent_shingles(texts.select("text")), "text"), "prefixes")
    classes = sets.where("n > 0").groupBy("digest").agg(F.min("item").alias("first"))
    first = sets.join(classes, (sets["digest"] == classes["digest"]) & (F.col("item") == F.col("first")),
                      "left_semi")
    entries = first.select("item", F.col("n").alias("size"), F.posexplode("prefix").alias("at", "key"))
    entries = stored(shared_keys(entries), "shared-shingles")
    labels = linked_classes(stored(with_needs(entries), "needs"),
                            texts.withColumnRenamed("text", "body"), similar)
    joined = (sets.join(classes, "digest", "left")
              .join(labels.withColumnRenamed("item", "first"), "first", "left"))
    return joined.select(F.col("item").alias(key), F.col("n").alias("n_shingles"), F.when(
        F.col("item").isNotNull(), F.coalesce("label", "first", "item")).alias("component_id"))
