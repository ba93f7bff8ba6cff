"""Puts documents into shards of nearly equal bytes, with equal texts always together.

Karmarkar-Karp differencing: every group of texts starts as a partition of its own, with
all its bytes in one shard and none in the others. The two partitions with the largest
spread are combined again and again, the fullest shard of one with the emptiest of the
other, until one partition is left.

Groups that weigh enough to matter take part by themselves: at most HEAVY of them can
exist. All others are first gathered by hash into as many bundles, so the driver combines
a fixed number of weights however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from playlytics.llm.tables import stored

HEAVY = 4096  # a group weighs more than one part in so many of all bytes, or joins a bundle
SLOT_ROWS = 250_000  # rows of a shard that one task numbers


def difference(weights: list[int], shards: int) -> list[int]:
    """The shard of each weight."""
    # A partition: spread, tie-breaker, and (bytes, members) by shard in falling order.
    # Members are pairs of pairs with positions at the ends, so joining takes no copy.
    heap = [(-w, i, [(w, i), *[(0, None)] * (shards - 1)]) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        both = sorted(((a + b, (m, n)) for (a, m), (b, n) in zip(one, reversed(other))),
                      key=lambda shard: -shard[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], i, both))
    placed = [0] * len(weights)
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        open_ = [members]
        while open_:
            member = open_.pop()
            if isinstance(member, tuple):
                open_ += member
            elif member is not None:
                placed[member] = shard
    return placed


def shard_by_bytes(df: DataFrame, shards: int = 16, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per row of `df`: the key, size (bytes of the text plus 1), text_crc32, shard
    (from 0) and slot, the row's number within its shard (from 0, without gaps).

    Null texts count as empty. Repeated rows each get a slot. An empty table gives none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(df.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("_group")), "sharding")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("_group").agg(F.sum("size").alias("weight"))
    heavy = F.col("weight") * HEAVY > total
    bundle = F.pmod(F.xxhash64("_group"), F.lit(HEAVY)).cast("int")
    weights = groups.groupBy(F.when(heavy, F.col("_group")).alias("_heavy"),
                             F.when(~heavy, bundle).alias("_bundle")
                             ).agg(F.sum("weight").alias("weight")).collect()  # 2 * HEAVY at most
    placed = difference([w["weight"] for w in weights], shards)
    spark = df.sparkSession

    def table(column: str, kind: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(
            [(w[column], shard) for w, shard in zip(weights, placed) if w[column] is not None],
            f"{column} {kind}, {column}_shard int"))

    sharded = (rows.withColumn("_bundle", bundle)
               .join(table("_heavy", "binary"), F.col("_group") == F.col("_heavy"), "left")
               .join(table("_bundle", "int"), "_bundle", "left")
               .select(key, "size", "text_crc32",
                       F.coalesce("_heavy_shard", "_bundle_shard").alias("shard"),
                       F.pmod(F.xxhash64(key, "_group"), F.lit(1 + n_rows // SLOT_ROWS)).alias("_part")))
    # Rows are numbered within parts of a shard; each part starts where the last one ended.
    part = ["shard", "_part"]
    begins = sharded.groupBy(part).agg(F.count("*").alias("n")).select(*part, (F.sum("n").over(
        Window.partitionBy("shard").orderBy("_part")) - F.col("n")).alias("_begin"))
    number = F.row_number().over(Window.partitionBy(part).orderBy(key, "text_crc32", "size"))
    return sharded.withColumn("_number", number).join(begins, part).select(
        key, "size", "text_crc32", "shard", (F.col("_begin") + F.col("_number") - 1).alias("slot"))
