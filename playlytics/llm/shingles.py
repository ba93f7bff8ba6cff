"""Word shingles of texts as 64-bit numbers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

WIDTH = 5
SPACES = b"\t\n\v\f\r"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + SPACES,
                        string.ascii_lowercase.encode() + b" " * len(SPACES))
FACTOR = 0x9E3779B97F4A7C17
PIECE = 1 << 18  # bytes of text numbered at once


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads numbers over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


CODES = mixed(np.arange(1, 257, dtype=np.uint64) << np.uint64(40))  # a number for each byte


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of FACTOR and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(size, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def numbered_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words between spaces start, and a number for each: the sum of its bytes'
    codes, each times the power of its place in the word."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(raw == ord(" "), prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(2 * PIECE, 1 << len(data).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(CODES[raw] * up[:len(raw)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def windows(numbers: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of `width` words."""
    total = np.full(max(len(numbers) - width + 1, 0), width, np.uint64)
    for i in range(width):
        total = total * np.uint64(FACTOR) + numbers[i:i + len(total)]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def blocks(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """The texts in plain lower case, some at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text.encode("utf-8", "replace").translate(PLAIN))
        size += len(block[-1])
        if size >= PIECE:
            yield block
            block, size = [], 0
    if block:
        yield block


def numbered_texts(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """The words of some texts at a time as numbers, and where each text starts and ends in
    them. Words stand between ASCII white space and are compared without ASCII case."""
    for block in blocks(texts):
        data = b" ".join(block)
        starts, numbers, at = [], [], 0
        while at < len(data):  # pieces end between words
            end = data.find(b" ", at + PIECE)
            end = end if end >= 0 else len(data)
            places, found = numbered_words(data[at:end])
            starts.append(places + at)
            numbers.append(found)
            at = end
        words = np.concatenate(numbers) if numbers else np.empty(0, np.uint64)
        ends = np.cumsum([len(text) + 1 for text in block])
        lasts = np.searchsorted(np.concatenate(starts), ends).tolist() if starts else [0] * len(block)
        yield words, list(zip([0, *lasts], lasts))


def shingle_sets(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of WIDTH words in rising order. Fewer words make
    one shingle, and no words make none."""
    for words, places in numbered_texts(texts):
        whole = windows(words, WIDTH)
        for low, high in places:
            if high - low >= WIDTH:
                yield distinct(whole[low:high - WIDTH + 1])
            else:
                yield windows(words[low:high], high - low) if high > low else words[:0]


def shingles(text: str) -> np.ndarray:
    """The shingles of a single text."""
    return next(shingle_sets([text]))


@lru_cache(64)
def kept_shingles(text: str) -> np.ndarray:
    return shingles(text)


@F.pandas_udf(BooleanType())
def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
    """Whether the shingles of two texts have a Jaccard similarity of 0.8 or more."""
    def one(a: str, b: str) -> bool:
        x, y = kept_shingles(a), kept_shingles(b)
        both = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
        return 100 * both >= 80 * (len(x) + len(y) - both)

    return pd.Series(list(map(one, ones, others)), dtype=bool)
