"""Finds passages of benchmark items in documents with an FM-index over each shard.

A shard is a run of documents, written as numbers: every word that some item has gets its
own, all others and the ends of documents are 0. Its index is the Burrows-Wheeler
transform in a wavelet matrix, which answers how often a number occurs before a row.
Phrases are looked up from their last word to their first, all at once; each word narrows
the range of suffixes that start with what has been read. The places of the occurrences
come from a sample of the suffix positions, reached by walking backwards.

Phrases are the windows of a few consecutive words of an item. Items are looked up in
blocks of bounded size, so neither the driver nor a task ever holds all of a large set.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
# Lower-cases A to Z and turns what separates words into spaces; keeps the length.
TO_WORDS = bytes(b if b in WORD_BYTES else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase
                 else 32 for b in range(256))
SHARD_WORDS = 1 << 18  # a longer text makes a shard of its own
BLOCK_WORDS = 1 << 20
EVERY = 8  # of the suffix positions within a run of known words, one in so many is kept
FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TO_WORDS).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by prefix doubling. Zeros differ from each
    other, in order of position; the last symbol is 0."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    place = np.arange(n)
    fresh = np.append(True, (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    tied, read = order[~(fresh & np.append(fresh[1:], True))], 1
    while len(tied):
        key = rank[tied] * n + rank[tied + read]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        group, place = rank[tied], np.arange(len(tied))
        fresh = np.append(True, key[1:] != key[:-1])
        opens = np.append(True, group[1:] != group[:-1])
        within = place - np.maximum.accumulate(np.where(opens, place, 0))
        rank[tied] = group + within[np.maximum.accumulate(np.where(fresh, place, 0))]
        tied, read = tied[~(fresh & np.append(fresh[1:], True))], read * 2
    order[rank] = np.arange(n)
    return order


class WaveletMatrix:
    """Counts of each number before any row of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~ones, dtype=np.int32))
            self.levels.append((bit, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.base = self.follow(np.arange(size), np.zeros(size, np.int64))

    def follow(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            before = zeros[rows]
            rows = np.where(symbols >> bit & 1, zeros[-1] + rows - before, before)
        return rows

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.follow(symbols, rows) - self.base[symbols]


class ShardIndex:
    """FM-index of a sequence of numbers below `size` that ends with 0."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix
        self.ranks = WaveletMatrix(self.last, size)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        # Walking back stops at a 0, so the start of each run of words is always kept.
        self.kept = (self.last == 0) | (order % EVERY == 0)
        self.sample = order[self.kept]
        self.sampled = np.cumsum(self.kept) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and places of all occurrences. Rows of `phrases` end with the
        phrase's last word and are filled with 0 in front."""
        found, which = [], np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            word = phrases[which, column]
            over = word == 0
            found.append((which[over], low[over], high[over]))
            which, low, high, word = (x[~over] for x in (which, low, high, word))
            low, high = (self.first[word] + self.ranks.rank(word, x) for x in (low, high))
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        found.append((which, low, high))
        which, low, high = map(np.concatenate, zip(*found))
        times = high - low
        rows = np.repeat(low - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
        return np.repeat(which, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows]
            places[open_[kept]] = self.sample[self.sampled[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            word = self.last[rows]
            rows, steps = self.first[word] + self.ranks.rank(word, rows), steps + 1
        return places


class PhraseBlock:
    """The phrases of a block of items and the numbers of their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.ids, rows, self.owner = [item for item, _ in items], [], []
        for at, (_, words) in enumerate(items):
            coded = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(coded) - window + 1)):
                phrase = coded[i:i + window]
                rows.append([0] * (window - len(phrase)) + phrase)
                self.owner.append(at)
        self.phrases = np.array(rows, np.int64).reshape(-1, window)
        self.owner = np.array(self.owner, np.int64)
        self.lengths = (self.phrases > 0).sum(axis=1)

    def search(self, texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
        """For each text, the merged spans of words within occurrences, and the items."""
        get = self.numbers.get
        coded = np.array([n for words in texts for n in (*(get(w, 0) for w in words), 0)], np.int64)
        # Of each run of unknown words, only the first is indexed.
        keep = (coded > 0) | (np.append(1, coded[:-1]) > 0) | (np.arange(len(coded)) == len(coded) - 1)
        phrase, at = ShardIndex(coded[keep], len(self.numbers) + 1).search(self.phrases)
        start = np.flatnonzero(keep)[at]
        depth = np.zeros(len(coded) + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + self.lengths[phrase], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
        opened, closed = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
        pairs = np.unique(np.stack([np.searchsorted(begins, start, "right") - 1,
                                    self.owner[phrase]]), axis=1)
        spans_at = np.searchsorted(opened, begins)
        items_at = np.searchsorted(pairs[0], np.arange(len(begins)))
        for i, begin in enumerate(begins[:-1]):
            own = slice(spans_at[i], spans_at[i + 1])
            yield (list(zip((opened[own] - begin).tolist(), (closed[own] - begin).tolist())),
                   [self.ids[k] for k in pairs[1, items_at[i]:items_at[i + 1]]])


def shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        words = words_of(text)
        if shard and size + len(words) > SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append(words)
        size += len(words)
    if shard:
        yield shard


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def blocks_of(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for item, body in items.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
            F.col(key).cast("string"), text).toLocalIterator():
        if words := words_of(body):
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def with_contamination(df: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                       item_key: str = "item_id", item_text: str = "text",
                       name: str = "found") -> DataFrame:
    """`df` with a struct in column `name`: n_words; spans, the runs of words (from 0, end
    excluded) that lie in occurrences of item windows; items, the distinct keys of the
    items that occur, sorted as text. Words are runs of letters, digits and non-ASCII
    characters, compared without ASCII case. An item of fewer than `window` words is one
    window. Null texts have no words; items without a key or words are left out.
    """
    body, before = F.coalesce(F.col(text), F.lit("")), F.lit(None).cast(f"struct<{FOUND}>")
    for i, block in enumerate(blocks_of(items, item_key, item_text)):
        df = df.withColumn(name, block_search(block, window)(body, before["spans"], before["items"])
                           if i else block_search(block, window)(body))
        before = F.col(name)
    return df


def block_search(block: list[tuple[str, list[bytes]]], window: int):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        phrases = PhraseBlock(block, window)
        for batch in batches:
            columns, rows = batch if isinstance(batch, tuple) else (batch,), []
            for shard in shards(columns[0]):
                rows += [(len(words), spans, items) for words, (spans, items) in zip(
                    shard, phrases.search(shard) if block else (([], []) for _ in shard))]
            if len(columns) > 1:  # what earlier blocks of items found
                rows = [(n, merged([*spans, *((s["start"], s["end"]) for s in old)]), [*items, *more])
                        for (n, spans, items), old, more in zip(rows, *columns[1:])]
            yield pd.DataFrame([(n, [{"start": a, "end": b} for a, b in spans], sorted(set(items)))
                                for n, spans, items in rows], columns=["n_words", "spans", "items"])

    return search


def without_spans(text: str, spans: list) -> str:
    """The text less the given runs of words, each with what stands between its words."""
    body = text.encode("utf-8", "replace")
    words, begins, at = body.translate(TO_WORDS), [], 0
    for word in words.split():
        at = words.index(word, at)
        begins.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for span in spans:
        kept.append(body[at:begins[span["start"]][0]])
        at = begins[span["end"] - 1][1]
    return b"".join([*kept, body[at:]]).decode("utf-8", "replace")


@F.pandas_udf(StringType())
def remove_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without their spans of words, as `with_contamination` gives them."""
    return pd.Series([without_spans(t, s) if len(s) else t for t, s in zip(texts, spans)],
                     dtype=object)
