"""Classes of items linked by similarity, without listing all pairs of a large group.

Items that share keys are candidates. Comparing all of them is out of the question where
thousands are copies of each other, and needless: only the classes matter. So each item is
first compared with a single partner, of the first and last items of its keys the one that
shares most of them, which joins copies into classes. Every candidate pair across classes
is compared after that, so no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from playlytics.llm.tables import stored
from playlytics.operators.households import household_components

PARTNER_ROUNDS = 3
WORTH = 0.1  # another round follows one in which so many of the items found a partner
CROWD = 32  # items of more classes than this on one key are compared in blocks
BLOCK = 512  # items of a crowded key in a block
PAIRS = 2048  # pairs whose keys are looked at together
COLUMNS = 2048  # keys of a block laid out together


def shared_keys(entries: DataFrame) -> DataFrame:
    """The entries (key, item, ...) whose key more than one item has, with `held`, the
    number of entries of the key."""
    # A window sorts the entries once, where a join with their counts would deal and sort them twice.
    own = Window.partitionBy("key")
    counted = entries.withColumns({"held": F.count("*").over(own), "low": F.min("item").over(own),
                                   "high": F.max("item").over(own)})
    return counted.where("low < high").drop("low", "high")


def compared(pairs: DataFrame, bodies: DataFrame, similar: Callable[[str, str], Column]) -> DataFrame:
    """The pairs (one, other) whose bodies are similar. `bodies`: item, body.

    The pairs are stored first, so Spark knows their size: where they are few, the bodies
    are only scanned, and no others than those to compare are shuffled.
    """
    pairs = stored(pairs, "candidates")
    one, other = (bodies.join(pairs, F.col("item") == F.col(c)).select(
        "one", "other", F.col("body").alias(f"{c}_body")) for c in ("one", "other"))
    return one.join(other, ["one", "other"]).where(similar("one_body", "other_body")).select("one", "other")


def labels_of(links: DataFrame) -> DataFrame:
    """The least item that each linked item reaches: item, label."""
    ends = links.select(F.explode(F.array("one", "other")).alias("item"),
                        F.struct("one", "other").alias("link"))
    return household_components(ends, "item", "link").select("item", F.col("household_id").alias("label"))


def pairs_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of a block's items that may be similar by all keys they share.

    Which item has which key is laid out for COLUMNS keys at a time, so memory does not grow
    with the number of keys.
    """
    key, apart = rows["key"].iloc[0], rows["low"].iloc[0] != rows["high"].iloc[0]
    values, column, held = np.unique(np.concatenate(rows["keys"].to_list()), return_inverse=True, return_counts=True)
    common = np.flatnonzero(held[column] > 1)
    common = common[np.argsort(column[common], kind="stable")]
    values, column = values[held > 1], (np.cumsum(held > 1) - 1)[column[common]]
    owner = np.repeat(np.arange(len(rows)), rows["keys"].map(len))[common]
    ats = np.concatenate(rows["ats"].to_list())[common]
    earlier = np.zeros(len(values), bool)
    earlier[column] = np.concatenate(rows["marks"].to_list())[common]
    earlier &= values < key

    def laid_out() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(values), COLUMNS):
            low, high = np.searchsorted(column, [start, start + COLUMNS])
            places = np.full((len(rows), min(COLUMNS, len(values) - start)), -2, np.int32)
            places[owner[low:high], column[low:high] - start] = ats[low:high]
            yield start, places

    shared, before = np.zeros((2, len(rows), len(rows)), np.float32)
    for start, places in laid_out():
        both = (places > -2).astype(np.float32)
        shared += both @ both.T
        both = both[:, earlier[start:start + COLUMNS]]
        before += both @ both.T
    size, need, label, part = (rows[c].to_numpy() for c in ("size", "need", "label", "part"))
    may = (shared >= np.minimum.outer(need, need)) & (before == 0)
    may &= 100 * np.minimum.outer(size, size) >= 80 * np.maximum.outer(size, size)
    may &= label[:, None] < label
    if apart:
        may &= part[:, None] != part
    one, other = np.nonzero(may)
    # Keys before the last shared one that are not shared never will be.
    left = np.zeros(len(one), np.int64)
    for _, places in laid_out():
        has = places > -2
        for start in range(0, len(one), PAIRS):
            i, j = one[start:start + PAIRS], other[start:start + PAIRS]
            both = has[i] & has[j]
            last = has.shape[1] - 1 - both[:, ::-1].argmax(axis=1)
            left[start:start + PAIRS] = np.where(
                both[np.arange(len(i)), last], np.minimum(size[i] - places[i, last], size[j] - places[j, last]),
                left[start:start + PAIRS])
    kept = 180 * (shared[one, other] + left - 1) >= 80 * (size[one] + size[other])
    return pd.DataFrame({"one": rows["item"].to_numpy()[one[kept]], "other": rows["item"].to_numpy()[other[kept]]})


def crowded_pairs(entries: DataFrame, crowded: DataFrame) -> DataFrame:
    """The pairs (one, other) of different classes that have a crowded key in common and may be
    similar by all keys they share.

    Such a key's items are dealt into blocks. Two blocks are compared inside a task, so only
    pairs that may be similar leave it, each at the first crowded key that both items have.
    """
    marked = entries.drop("held").join(crowded, "key", "left").withColumn("crowded", F.col("held").isNotNull())
    keys = F.sort_array(F.collect_list(F.struct("key", "at", "crowded")))
    sets = marked.groupBy("item").agg(F.first("label").alias("label"), F.min("need").alias("need"),
                                      F.min("size").alias("size"), keys.alias("own"))
    parts = F.ceil(F.col("items") / BLOCK).cast("int")
    items = marked.where("crowded").groupBy("key").agg(F.count("*").alias("items"))
    dealt = (marked.where("crowded").select("key", "item").join(items.select("key", parts.alias("parts")), "key")
             .withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
             .join(sets, "item").withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = dealt.withColumns({"low": F.least("part", "beside"), "high": F.greatest("part", "beside")}).select(
        "key", "low", "high", "part", "item", "label", "need", "size", F.col("own.key").alias("keys"),
        F.col("own.at").alias("ats"), F.col("own.crowded").alias("marks"))

    kind = entries.schema["item"].dataType.simpleString()
    return blocks.groupBy("key", "low", "high").applyInPandas(pairs_in_block, f"one {kind}, other {kind}")


def linked_classes(entries: DataFrame, bodies: DataFrame,
                   similar: Callable[[str, str], Column]) -> DataFrame:
    """item and label of all items with links: the least item reached by links.

    entries: key, item, need, size and at, for keys of two items or more. Two items are
    compared if they share as many keys as the lesser `need` of the two, and if a
    similarity of 0.8 is still possible: by their sizes, and by what can still be shared
    after `at`, the place of the last shared key in the item's ordered set. Keys that are
    not of an ordered set have -1 there. bodies: item and body, read once or more for each
    comparison. similar: a condition on the names of two columns with bodies.
    """
    links, open_ = None, entries.withColumn("label", F.col("item"))
    items = entries.select("item").distinct().count()
    for _ in range(PARTNER_ROUNDS):
        # Of each key, the first and the last item by class, if these are of two classes.
        ends = open_.groupBy("key").agg(F.min(F.struct("label", "item", "size")).alias("low"),
                                        F.max(F.struct("label", "item", "size")).alias("high"))
        offers = (open_.join(ends.where("low.label < high.label"), "key")
                  .select("item", "label", "size", "need", F.explode(F.array("low", "high")).alias("to"))
                  .where((F.col("to.label") != F.col("label")) & alike("size", "to.size"))
                  .groupBy("item", F.col("to.item").alias("to"))
                  .agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need"))
        partner = offers.groupBy("item").agg(F.max(F.struct("n", "to")).alias("best")).select(
            F.col("item").alias("one"), F.col("best.to").alias("other"))
        found = stored(compared(partner, bodies, similar), "links")
        joined = found.count()
        if joined:
            links = found if links is None else links.union(found)
            open_ = across(entries, labels_of(links))
        if joined < WORTH * items:
            break
    classes = open_.select("key", "label").distinct()
    crowded = stored(classes.groupBy("key").agg(F.count("*").alias("held")).where(F.col("held") > CROWD), "crowded")
    few = open_.join(crowded, "key", "left_anti")
    classes = classes.join(crowded, "key", "left_anti")
    pairs = classes.join(classes.withColumnRenamed("label", "to"), "key").where("label < to")
    to = few.select("key", *(F.col(c).alias(f"to_{c}") for c in ("item", "label", "need", "size", "at")))
    candidates = (pairs.join(few, ["key", "label"])
                  .join(to.withColumnRenamed("to_label", "to"), ["key", "to"])
                  .where(alike("size", "to_size"))
                  .groupBy(F.col("item").alias("one"), F.col("to_item").alias("other"))
                  .agg(F.count("*").alias("n"), F.min(F.least("need", "to_need")).alias("need"),
                       F.min(F.col("size") + F.col("to_size")).alias("sizes"),
                       # Keys before the last shared one that are not shared never will be.
                       F.min(F.least(F.col("size") - F.col("at"), F.col("to_size") - F.col("to_at"))
                             ).alias("left"))
                  .where("n >= need AND 180 * (n + left - 1) >= 80 * sizes").select("one", "other"))
    if crowded.limit(1).count():
        candidates = candidates.union(crowded_pairs(open_, crowded)).distinct()
    rest = stored(compared(candidates, bodies, similar), "links")
    return labels_of(rest if links is None else links.union(rest))


def alike(size: str, other: str) -> Column:
    return 100 * F.least(size, other) >= 80 * F.greatest(size, other)


def across(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries with their items' classes, of the keys that still join several."""
    named = entries.join(labels, "item", "left").withColumn("label", F.coalesce("label", "item"))
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return stored(named.join(mixed.where("low < high").select("key"), "key"), "open-keys")
