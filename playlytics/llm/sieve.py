"""Sorts out most rows that a join would drop, before they are shuffled for it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

PLACES = 1 << 26  # bits, so 8 MB however many numbers there are
PART = 1 << 15  # bits that Spark puts together in one row


def sieve(found: DataFrame, column: str) -> Callable[[Column | str], Column]:
    """A function of a column with arrays of numbers, which tells of each number whether it may
    be in `column` of `found`. One that is there is never missed; the more there are, the more
    others pass too, so a join has to follow."""
    place = F.pmod(F.col(column), F.lit(PLACES).cast("long"))
    parts = found.select(F.floor(place / PART).alias("part"), (place % PART).alias("bit")).repartition("part").groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros(PLACES // 8, np.uint8)
    for part, own in parts.toLocalIterator():
        bits[part * PART // 8:(part + 1) * PART // 8] = np.frombuffer(own, np.uint8)

    @F.pandas_udf("array<boolean>")
    def may_be_there(lists: pd.Series) -> pd.Series:
        if not len(lists):
            return pd.Series([], dtype=object)
        at = np.concatenate(lists.to_list()).astype(np.int64) & (PLACES - 1)
        there = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        ends = np.cumsum(lists.map(len)).tolist()
        return pd.Series([there[low:high] for low, high in zip([0, *ends], ends)], dtype=object)

    return may_be_there
