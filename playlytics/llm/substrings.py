"""Removes every part of a text that repeats a string of WIDTH bytes found elsewhere.

The strings of WIDTH bytes are suffixes cut short, and equal ones are found by induced
sorting. Only a sample of the suffixes is sorted directly: each window of WIDTH bytes has an
anchor, the place in it whose next GRAM bytes have the least hash, so equal windows have
their anchors at the same place. Suffixes that start at anchors with the same bytes are
sorted, with the length of the prefix that neighbours share. The order and the shared
lengths of the suffixes one byte further left follow from these by one stable sort on that
byte, again and again, until all windows around the anchors are done.

Spark deals the anchors out by their bytes and sorts them on disk, so a task reads one
group of anchors after another. Anchors found once, and those whose whole surroundings are
equal, as in copies, are settled by counting and never sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from playlytics.llm.shingles import mixed
from playlytics.llm.tables import stored

WIDTH, GRAM = 400, 64
REACH = WIDTH - GRAM  # of an anchor from the start of its window
PART = 1 << 20  # windows of a long text looked at together
CONTEXTS = 20_000  # sorted together, unless a single group has more
ANCHORS = "array<struct<start: int, windows: int, at: int, gram: long, context: long>>"


def anchors(body: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs of windows with the same anchor: the first window's start, their number, the
    anchor's place in the first, and hashes of the anchor's bytes and of all their bytes."""
    for begin in range(0, len(body) - WIDTH + 1, PART):
        part = np.frombuffer(body[begin:begin + PART + WIDTH - 1], np.uint8)
        grams, step = part.astype(np.uint64) + np.uint64(1), 1
        while step < GRAM:
            grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:]
            step *= 2
        grams = mixed(grams)
        least = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while 2 * step <= REACH + 1:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least = np.minimum(least[:len(least) - (REACH + 1 - step)], least[REACH + 1 - step:])
        places = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        ends = np.append(starts[1:], len(places))
        whole, found = part.tobytes(), grams[places[starts]].astype(np.int64)
        for start, end, place, gram in zip(*(x.tolist() for x in (starts, ends, places[starts], found))):
            yield (begin + start, end - start, place - start, gram, xxhash.xxh3_64_intdigest(
                whole[start:end + WIDTH - 1], place - start) - (1 << 63))


def repeated_windows(groups: np.ndarray, bodies: list[bytes], at: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each context, which of its windows (by number) another context has too. Contexts
    of a group have anchors with the same bytes, at place `at` of their bodies."""
    n = len(bodies)
    order = np.array(sorted(range(n), key=lambda i: (groups[i], bodies[i][at[i]:])))
    right, left = np.zeros((n, WIDTH), np.uint8), np.zeros((n, REACH + 1), np.uint8)
    lengths = np.array([len(b) for b in bodies]) - at
    for i, body in enumerate(bodies):
        right[i, :lengths[i]] = np.frombuffer(body, np.uint8, offset=at[i])
        left[i, :at[i]] = np.frombuffer(body, np.uint8, at[i])[::-1]
    one, other = order[:-1], order[1:]
    shared = np.where((right[one] != right[other]).any(1), (right[one] != right[other]).argmax(1), WIDTH)
    shared = np.minimum(shared, np.minimum(lengths[one], lengths[other])) * (groups[one] == groups[other])
    shared = np.concatenate([[0], shared, [0]])  # with the context before
    repeated = np.zeros((n, REACH + 1), bool)
    for back in range(REACH + 1):
        if back:
            old = np.flatnonzero(at[order] >= back)
            if not len(old):
                break
            key = groups[order[old]] * 256 + left[order[old], back - 1]
            by_key = np.argsort(key, kind="stable")
            old, key = old[by_key], key[by_key]
            between = np.minimum.reduceat(shared, np.stack([old[:-1] + 1, old[1:] + 1], 1).ravel())[::2] \
                if len(old) > 1 else np.zeros(0, np.int64)
            shared = np.concatenate([[0], np.where(key[1:] == key[:-1], between + 1, 0), [0]])
            order = order[old]
        twice = np.maximum(shared[:-1], shared[1:]) >= WIDTH
        number = at[order] - back
        twice &= number < windows[order]
        repeated[order[twice], number[twice]] = True
    return repeated


def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of repeated windows of each context; its rows come in order of `gram`."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(pd.factorize(rows["gram"])[0], list(rows["body"]),
                                 rows["at"].to_numpy(np.int64), rows["windows"].to_numpy(np.int64))
        edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
        context, begins = np.nonzero(edges == 1)
        return pd.DataFrame({"gram": rows["gram"].to_numpy()[context], "context": rows["context"].to_numpy()[context],
                             "first": begins, "last": np.nonzero(edges == -1)[1] - 1})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CONTEXTS:
            rows = pd.concat(held)
            open_ = rows["gram"] == rows["gram"].iloc[-1]
            held = [rows[open_]]
            if not open_.all():
                yield settle(rows[~open_])
    if held:
        yield settle(pd.concat(held))


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, hash of the text, and spans (start and end in bytes) that repeat elsewhere."""
    @F.pandas_udf(ANCHORS)
    def anchors_of(texts: pd.Series) -> pd.Series:
        names = ("start", "windows", "at", "gram", "context")
        return pd.Series([[dict(zip(names, a)) for a in anchors(t.encode("utf-8", "replace"))]
                          for t in texts], dtype=object)

    texts = df.where(F.octet_length(text) >= WIDTH).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = stored(texts.select("doc", "hash", F.inline(anchors_of("text"))), "anchors")
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")
                                                              ).alias("mixed")).where("n > 1")
    met = stored(found.join(grams.drop("n"), "gram"), "met-anchors")
    contexts = met.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"),
        F.min(F.struct("doc", "hash", "start", "windows", "at")).alias("place"))
    contexts = stored(contexts, "contexts")
    copies = contexts.where("n > 1").select("gram", "context", F.lit(0).alias("first"),
                                            (F.col("place.windows") - 1).alias("last"))
    bodies = (texts.join(contexts.where("mixed").select("gram", "context", "place.*"), ["doc", "hash"])
              .select("gram", "context", "at", "windows", F.substring(
                  F.encode("text", "UTF-8"), F.col("start") + 1, F.col("windows") + WIDTH - 1).alias("body")))
    single = bodies.repartition("gram").sortWithinPartitions("gram").mapInPandas(
        compare, "gram long, context long, first int, last int")
    return (met.join(copies.union(single), ["gram", "context"])
            .groupBy("doc", "hash").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("first")).alias("start"),
                (F.col("start") + F.col("last") + WIDTH).alias("end"))).alias("spans")))


def remaining(body: bytes, spans: list) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number removed, and that of maximal removed runs."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            kept.append(body[at:start])
            runs += 1
        at = max(at, end)
    rest = b"".join([*kept, body[at:]])
    return rest, len(body) - len(rest), runs


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `df`: the key, n_bytes, n_removed, n_spans, and kept, the bytes
    left. Null texts are empty; rows with the same key and text get the same result, and
    count as repeats of each other."""
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remaining(t.encode("utf-8", "replace"), [] if s is None else s)
                             for t, s in zip(texts, spans)], columns=["kept", "n_removed", "n_spans"])

    rows = df.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    spans = repeated_spans(df, key, text)
    joined = rows.join(spans, F.col("_key").eqNullSafe(F.col("doc")) & (F.xxhash64("_text") == F.col("hash")), "left")
    return joined.select("_key", F.octet_length("_text").cast("long").alias("n_bytes"),
                         cut("_text", "spans").alias("cut")).select(
        F.col("_key").alias(key), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
