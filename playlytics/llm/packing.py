"""Packs tokenized documents into as few training sequences of fixed length as possible.

Best fit: documents go, longest first, into the fullest sequence that still has room for
them. This runs in bulk. Documents of one length are alike, and so are sequences with one
gap, so a step deals all documents of a length at once: to the sequences with the smallest
gap that fits, then to those with the next, and the rest to new ones. Gaps are updated after
every step. A step needs only the number of documents of each length, so the table of
lengths, bounded by the sequence length, is all that reaches Spark's driver. Documents are
ranked within their length by Spark, and each finds its place by its rank.
"""

from __future__ import annotations

import bisect
import re
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from playlytics.llm.tables import stored

WORDS = 1 << 19  # words whose ids a task keeps before it starts afresh, some 150 bytes each
RANKED = 250_000  # pieces of one length that one task ranks
# A word and the punctuation after it, which an apostrophe may not open: "'s" is a token.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*)?").fullmatch
# Byte-level vocabularies write bytes as letters: printable Latin-1 as itself, the others as
# the letters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


@lru_cache(1)
def encoder(path: str):
    """A function from texts to their ids, as little-endian 32-bit numbers.

    The vocabulary's merges never cross white space, so each word between spaces is encoded
    once, and texts are put together from the words' ids. Latin words, perhaps with
    punctuation after them, are lower-cased here and go straight to the library's merges;
    all others go through the whole library.
    """
    library, known = Tokenizer.from_file(path), {}
    library.no_truncation()
    library.no_padding()

    def merged(word: str) -> bytes:
        return array("I", [token.id for token in library.model.tokenize(word)]).tobytes()

    marks = lru_cache(4096)(merged)

    def ids(word: str) -> bytes:
        latin = LATIN_WORD(word)
        if not latin:
            return array("I", library.encode(word, add_special_tokens=False).ids).tobytes()
        letters, mark = latin[1].lower(), latin[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return merged(letters) + marks(mark) if mark else merged(letters)

    def encode(text: str) -> bytes:
        words = text.encode("utf-8", "replace").split()  # at ASCII white space
        if len(known) > WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = ids(word.decode())
        return b"".join([known[w] for w in words])

    return encode


def token_pieces(df: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The ids of each document and `end_id` after them, in pieces of at most `length`: the key,
    piece (from 0), start (ids of the document before it), length, and ids as little-endian
    32-bit numbers. Only the last piece of a document may be shorter than `length`.

    `tokenizer`: a file of the tokenizers library whose pre-tokenizer drops white space. Null
    texts are empty: one piece with `end_id`. Repeated rows each give their pieces.
    """
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        encode, width = encoder(tokenizer), 4 * length

        def parts(body: str | None) -> list[bytes]:
            ids = encode(body or "") + last
            return [ids[at:at + width] for at in range(0, len(ids), width)]

        return texts.map(parts)

    return df.select(key, F.posexplode(cut(F.coalesce(text, F.lit("")))).alias("piece", "ids")).select(
        key, "piece", (F.col("piece").cast("long") * length).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Where documents go, by length and rank within it (from 0).

    counts: the number of documents by length. Each result (length, rank, sequence, each,
    offset) holds from that rank on: `each` documents of this length lie side by side from
    `offset` in this sequence, as many in the next, and so on.
    """
    places, opened = [], 0
    gaps, sizes = defaultdict(list), []  # runs of alike sequences (first, number) by gap; gaps in order

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                gap, first, number = room, opened, -(-left // (room // length))
                opened += number
            else:
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            each = gap // length
            filled = min(number, left // each)
            rest = min(left - filled * each, each) if filled < number else 0
            places.append((length, rank, first, each, room - gap))
            keep(gap - each * length, first, filled)
            keep(gap - rest * length, first + filled, 1 if rest else 0)
            keep(gap, first + filled + bool(rest), number - filled - bool(rest))
            rank += filled * each + rest
            left -= filled * each + rest
    return places


def ranked(pieces: DataFrame) -> DataFrame:
    """The pieces with `rank`, their number among those of their length, from 0. A length with
    very many pieces is ranked in parts, each of which starts where the last one ended."""
    columns = pieces.columns
    parts = 1 + pieces.count() // RANKED
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    part = ["length", "_part"]
    begins = dealt.groupBy(part).agg(F.count("*").alias("_n")).select(*part, (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_begin"))
    number = F.row_number().over(Window.partitionBy(part).orderBy(*columns))
    return dealt.withColumn("_number", number).join(begins, part).select(
        *columns, (F.col("_begin") + F.col("_number") - 1).alias("rank"))


def pack(pieces: DataFrame, room: int = 4096) -> DataFrame:
    """`pieces`, which have a `length` from 1 to `room`, with sequence_id and offset: the
    sequence of `room` tokens that each lies in, and the tokens before it there.

    Columns must be of types that can be sorted. An empty table gives no rows.
    """
    kept = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in kept.groupBy("length").count().collect()}
    places = np.array(sorted(best_fit(counts, room)), np.int64).reshape(-1, 5).T
    order = places[0] << 40 | places[1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted(order, size << 40 | rank, "right") - 1
        _, begin, first, each, offset = places[:, at]
        return pd.DataFrame({"sequence_id": first + (rank - begin) // each,
                             "offset": offset + (rank - begin) % each * size})

    return ranked(kept).withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces put together: sequence_id and ids, for pieces that still have theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda all_, ids: F.concat(all_, ids)).alias("ids"))
