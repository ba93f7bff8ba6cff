"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split by the vocabulary's pattern; each piece is encoded by itself. Within a
piece, the encoding is the one sequence of tokens in which every token may follow the one
before it: two tokens may stand together exactly when merging their joined bytes gives
the same two again. So the encoder takes the longest match at each place, checks it
against the token before, and steps back to a shorter match or an earlier place when
nothing fits. Places from which the end can't be reached are remembered, so a piece takes
time in proportion to its length.

The matcher works on text, so bytes are mapped to the 256 characters of Latin-1.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

# How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
                 r"""|\s+(?!\S)|\s+""")
# Encoded pieces and checked pairs kept before the older ones go, to bound a task's memory.
MAX_PIECES, MAX_PAIRS = 100_000, 150_000
HANDED_ON = 500  # texts whose ids are handed on together


class Followers(dict):
    """Whether merging the bytes of two tokens gives these two tokens, by both tokens' ranks."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        size = max(ranks.values()) + 1
        self.merges: dict[int, int] = {}
        # The two tokens that each is merged from; bytes are merged from nothing.
        self.left, self.right = array("i", range(size)), array("i", range(size))
        self.reached = {}
        for token, rank in sorted(ranks.items(), key=lambda pair: pair[1]):
            if len(token) == 1:
                self.reached[token] = rank
            for cut in range(len(token) - 1, 0, -1):
                one, other = self.reached.get(token[:cut]), self.reached.get(token[cut:])
                if one is not None and other is not None and self.stay_apart(one, other):
                    self.merges[one << 32 | other] = rank
                    self.left[rank], self.right[rank] = one, other
                    self.reached[token] = rank
                    break

    def stay_apart(self, one: int, other: int) -> bool:
        """Takes the last merges of both tokens back, one by one, and looks whether the parts
        that then meet would have been merged earlier."""
        merges, left, right = self.merges, self.left, self.right
        limit = 1 << 32
        while True:
            if merges.get(one << 32 | other, limit) < limit:
                return False
            # Of equal merges the one further left comes first.
            if one > other and right[one] != one or left[other] == other:
                if right[one] == one:
                    return True
                limit, one = one, right[one]
            else:
                limit, other = other + 1, left[other]

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        apart = self[pair] = self.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return apart


class ByteEncoder(dict):
    """Maps a piece of text to its token ids, packed as unsigned 32-bit integers.

    `ranks` holds the bytes of the vocabulary file: a base64 token and its rank a line.
    """

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank)
                      for token, rank in pairs}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.widest = max(map(len, self.ranks))
        self.may_follow = Followers(self.ranks)
        self.known = self.may_follow.reached  # by merging; other tokens are whole pieces only
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.known:
            self.matcher.add_word(token)
        self.split = regex.compile(pattern).findall
        self.older: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of a piece given in Latin-1."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        known, may_follow, match, widest = self.known, self.may_follow, self.matcher.longest_prefix, self.widest
        tokens, ends, dead, at, size = [], [0], set(), 0, len(piece)
        end = match(piece[:widest])
        while True:
            # The longest token from `at` that ends at `end` or before.
            while end > at and (token := known.get(piece[at:end])) is None:
                end -= 1
            if end == at:
                dead.add(at)
                tokens.pop()
                ends.pop()
                at, end = ends[-1], at - 1
            elif end not in dead and (not tokens or may_follow[tokens[-1] << 32 | token]):
                tokens.append(token)
                if end == size:
                    return tokens
                ends.append(end)
                at, end = end, end + match(piece[end:end + widest])
            else:
                end -= 1

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))).tobytes()
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                # Pieces that are met again soon come back from there.
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(1)
def byte_encoder(ranks: bytes) -> ByteEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return ByteEncoder(ranks)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text",
                 name: str = "tokens") -> DataFrame:
    """`df` with the token ids of each whole text as array<int> in column `name`, which
    replaces a column of that name. Nulls count as empty texts and have no tokens."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_encoder(ranks)
        for texts in batches:
            for at in range(0, len(texts), HANDED_ON):
                part = texts.iloc[at:at + HANDED_ON]
                yield pd.Series([array("i", encoder.encode(t)) for t in part], dtype=object)

    return df.withColumn(name, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_tokens(df: DataFrame, ranks_path: str, tokens: str = "tokens",
                  name: str = "text") -> DataFrame:
    """`df` with the text that the ids in column `tokens` stand for in column `name`.
    Null and empty lists give an empty text."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        encoder = byte_encoder(ranks)
        return pd.Series([encoder.decode(array("i", ids).tobytes()).decode("utf-8", "replace")
                          for ids in lists], dtype=object)

    return df.withColumn(name, decode(F.coalesce(F.col(tokens), F.array().cast("array<int>"))))


def with_round_trip(df: DataFrame, ranks_path: str, text: str = "text",
                    name: str = "encoded") -> DataFrame:
    """`df` with a struct in column `name` that proves what was encoded without holding it:
    n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the bytes that these ids decode to). Nulls count as empty texts."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder = byte_encoder(ranks)
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                 hashlib.sha256(encoder.decode(ids)).hexdigest())
                for ids in map(encoder.encode, texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.withColumn(name, digest(F.coalesce(F.col(text), F.lit(""))))
