"""Mines hard negatives: vectors of other labels that are nearly as close to an anchor as its
positives are.

A threshold join finds the vectors whose score with an anchor lies in a window. It starts
with a high threshold and lowers it for anchors whose windows are not full, so most vectors
are passed over early. Vectors lie in blocks, stored dimension by dimension. A block's index
is read in slices of dimensions; partial scores add up, and what the remaining dimensions can
still give is bounded by the norms of the rest of both vectors. Vectors that no anchor can
reach any more drop out, so their last dimensions are never looked at.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playlytics.llm.tables import stored

ROWS, WINDOWS = 2048, 1024  # vectors and windows compared at once
SLICES = 4  # partial scores are pruned so many times
FOUND = "anchor long, window int, id long, score long"


def in_blocks(df: DataFrame, prefix: str, size: int, width: int) -> DataFrame:
    """The rows packed into blocks of `size`: each column as one binary value, and `vector`
    as a matrix of `width` columns, where shorter vectors end in zeros."""
    names = [c for c in df.columns if c != "vector"]

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                vectors = np.zeros((len(part), width))
                for row, own in zip(vectors, part["vector"]):
                    row[:len(own)] = own
                # Numbers below 2 ** 53 are exact, so one type does for all columns.
                own = {prefix + c: [part[c].to_numpy(np.float64).tobytes()] for c in names}
                yield pd.DataFrame(own | {prefix + "vector": [vectors.tobytes()]})

    return df.mapInPandas(pack, ", ".join(f"{prefix}{c} binary" for c in [*names, "vector"]))


def rest_norms(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The norm of each vector from each edge on, rounded up."""
    squares = np.cumsum(np.square(vectors[:, ::-1]), axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))])[:, edges]) * (1 + 1e-9)


def reached(vectors: np.ndarray, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors reach the floor of some anchor, and their scores with all anchors."""
    edges = np.linspace(0, vectors.shape[1], SLICES + 1).astype(int)
    left, anchor_left = rest_norms(vectors, edges), rest_norms(anchors, edges)
    alive, scores = np.arange(len(vectors)), np.zeros((len(vectors), len(anchors)))
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        scores += vectors[alive, start:end] @ anchors[:, start:end].T
        on = (scores + left[alive, i + 1, None] * anchor_left[:, i + 1] >= floors).any(axis=1)
        alive, scores = alive[on], scores[on]
    return alive, scores


def closest(blocks: DataFrame, windows: DataFrame, width: int, best: int, same: bool) -> DataFrame:
    """The first `best` vectors in each window: anchor, window, id, score and rank from 1.

    windows: anchor, window, label, low, high and vector. Its vectors have scores from low to
    high and the anchor's label if `same`, else another. The windows are a small share of the
    vectors; blocks of both meet in full.
    """
    def search(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                own = {k: np.frombuffer(v) for k, v in row.items()}
                order = np.argsort(own["id"])
                vectors = own["vector"].reshape(len(order), width)[order]
                ids, labels = own["id"][order], own["label"][order]
                anchors, first, at = np.unique(own["w_anchor"], return_index=True, return_inverse=True)
                floors = np.full(len(anchors), np.inf)
                np.minimum.at(floors, at, own["w_low"])
                alive, scores = reached(vectors, own["w_vector"].reshape(len(at), width)[first], floors)
                scores = scores[:, at]
                fit = (scores >= own["w_low"]) & (scores <= own["w_high"])
                fit &= (labels[alive, None] == own["w_label"]) == same
                fit &= ids[alive, None] != own["w_anchor"]
                who, where = np.nonzero(fit)
                found = scores[who, where]
                order = np.lexsort((who, -found, where))
                who, where, found = who[order], where[order], found[order]
                starts = np.flatnonzero(np.diff(where, prepend=-1))
                place = np.arange(len(where)) - np.repeat(starts, np.diff(starts, append=len(where)))
                top = place < best
                yield pd.DataFrame({
                    "anchor": own["w_anchor"][where[top]].astype(np.int64),
                    "window": own["w_window"][where[top]].astype(np.int32),
                    "id": ids[alive[who[top]]].astype(np.int64), "score": found[top].astype(np.int64)})

    dealt = in_blocks(windows.repartition("anchor").sortWithinPartitions("anchor"), "w_", WINDOWS, width)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return (blocks.crossJoin(dealt).mapInPandas(search, FOUND)
            .withColumn("rank", rank).where(F.col("rank") <= best))


def filled(blocks: DataFrame, windows: DataFrame, lows: list, width: int, best: int, same: bool) -> DataFrame:
    """The first `best` vectors of each window, whose threshold is lowered from one of `lows`
    to the next until the window is full, or the last one is reached."""
    parts = []
    for low in lows:
        found = stored(closest(blocks, windows.withColumn("low", low), width, best, same), "found")
        full = found.where(F.col("rank") == best).select("anchor", "window")
        last = low is lows[-1]
        parts.append(found if last else found.join(full, ["anchor", "window"], "left_semi"))
        windows = windows if last else stored(windows.join(full, ["anchor", "window"], "left_anti"), "windows")
    return reduce(DataFrame.union, parts)


def hard_negatives(df: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Scores are inner products of the components floor(scale * x). Anchors are the rows whose
    key `every` divides. Positives are the closest other rows with the anchor's label. Negatives
    have another label and a score from 80 % to 100 % of the positive's; higher scores come
    first, then smaller keys. Fewer are given where there are no more.

    Rows with a null key, label or vector, or a null or non-finite component take no part. Of
    rows with one key, the least by label and vector does. Shorter vectors count as if filled
    up with zeros. Keys and scores must be below 2 ** 53.
    """
    x = F.col(vector)
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = (df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound)
            .groupBy(F.col(key).alias("id")).agg(F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"))
                                                       ).alias("row")).select("id", "row.*"))
    rows = stored(rows, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    width, typical = rows.agg(F.max(F.size("vector")), F.sqrt(F.avg(squares))).first()
    width = width or 1
    blocks = stored(in_blocks(rows, "", ROWS, width), "blocks")
    anchors = rows.where(F.col("id") % every == 0).withColumn("norm", F.sqrt(squares)).withColumnRenamed("id", "anchor")
    open_ = anchors.select("anchor", F.lit(0).alias("window"), "label", F.lit(float("inf")).alias("high"),
                           "norm", "vector")
    # Cosines of about a half and a quarter, then any score.
    lows = [F.col("norm") * typical * part for part in (0.5, 0.25)] + [F.lit(float("-inf"))]
    near = stored(filled(blocks, open_, lows, width, positives, True).select(
        "anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    beside = near.join(anchors, "anchor").select(
        "anchor", "window", "label", F.col("positive_score").cast("double").alias("high"), "norm", "vector")
    # A negative score can't lie between 80 % and 100 % of a positive's that is below zero.
    lows = [F.ceil(F.col("high") * part / 100).cast("double") for part in (90, 80)]
    hard = filled(blocks, beside.where("high >= 0"), lows, width, negatives, False)
    return hard.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
