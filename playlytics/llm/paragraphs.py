"""Finds paragraphs that repeat across documents, exactly or with small changes.

A paragraph is a line of enough words. Its MinHash signature is cut into bands; two
paragraphs that agree in any band are compared word by word. With BANDS bands of ROWS
values, two paragraphs of similarity 0.8 meet with a chance of 0.998, and of similarity 0.3
with one of 0.04. Similar paragraphs form classes, of which the first paragraph stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from playlytics.llm.links import linked_classes
from playlytics.llm.shingles import mixed, shingle_sets, similar
from playlytics.llm.sieve import sieve
from playlytics.llm.tables import stored

BANDS, ROWS = 16, 5
FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20)).astype(np.uint32)[:, None] | np.uint32(1)


def band_keys(own: np.ndarray) -> np.ndarray:
    """A number for each band of the signature of a set of shingles."""
    least = ((own >> np.uint64(32)).astype(np.uint32) * FACTORS).min(axis=1).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.T:
        keys = mixed(keys * np.uint64(31) + row)
    return keys.astype(np.int64)


def repeated_paragraphs(df: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = 20) -> DataFrame:
    """One row for each paragraph of at least `min_words` words that has a similar one in a
    document with another key: the key, paragraph (its line, from 0), n_words, kept_in and
    kept_paragraph (the first paragraph of its class) and removed, false for that one.

    Null texts have no paragraphs; rows without a key are left out.
    """
    @F.pandas_udf("item long, size long, bands array<long>")
    def signature(bodies: pd.Series) -> pd.DataFrame:
        sets = list(shingle_sets(bodies))
        return pd.DataFrame({
            "item": [xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) for own in sets],
            "size": list(map(len, sets)), "bands": list(map(band_keys, sets))})

    lines = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "body"))
    signed = (lines.withColumn("n_words", F.size(F.array_remove(F.split("body", r"[ \t-\r]+"), "")))
              .where(F.col("n_words") >= min_words).withColumn("set", signature("body")))
    found = stored(signed.select("doc", "at", "n_words", F.xxhash64("body").alias("print"), "set.*"), "paragraphs")
    # Most bands are those of a single set. Only the others are shuffled with all that belongs to them.
    shared = stored(found.select("item", F.explode("bands").alias("key")).groupBy("key").agg(
        F.min("item").alias("low"), F.max("item").alias("high")).where("low < high").select("key"), "shared-bands")
    likely = found.select("item", "size", F.inline(F.arrays_zip(
        F.col("bands").alias("key"), sieve(shared, "key")("bands").alias("likely")))).where("likely")
    entries = stored(likely.join(shared, "key").groupBy("key", "item").agg(F.first("size").alias("size")).select(
        "key", "item", "size", F.lit(1).alias("need"), F.lit(-1).alias("at")), "bands")
    # Each set's words are read from one of its paragraphs, without signing all of them again.
    places = stored(found.join(entries.select("item").distinct(), "item", "left_semi").groupBy("item").agg(
        F.min(F.struct("doc", "at", "print")).alias("place")).select("item", "place.*"), "places")
    printed = lines.withColumn("print", F.xxhash64("body"))
    bodies = printed.where(sieve(places, "print")(F.array("print"))[0]).join(
        places, ["doc", "at", "print"]).select("item", "body")
    labels = linked_classes(entries, stored(bodies.dropDuplicates(["item"]), "bodies"), similar)
    placed = found.join(labels, "item", "left").select(
        "doc", "at", "n_words", F.coalesce("label", "item").alias("label"))
    classes = placed.groupBy("label").agg(F.min(F.struct("doc", "at")).alias("kept"),
                                          F.max("doc").alias("last")).where("kept.doc < last")
    return placed.join(classes, "label").select(
        F.col("doc").alias(key), F.col("at").alias("paragraph"), "n_words",
        F.col("kept.doc").alias("kept_in"), F.col("kept.at").alias("kept_paragraph"),
        (F.struct("doc", "at") != F.col("kept")).alias("removed"))
