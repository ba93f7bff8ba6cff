"""Groups words with their spelling variants: words that one edit turns into each other.

Asymmetric chunks: a word is cut into two disjoint chunks, and one edit leaves one of them
whole. The other word, as long or longer by one, offers all its parts that could be that
chunk, which an edit moves by one place at most. Many words share a chunk such as a common
ending, so the rest of the word is cut the same way: one edit leaves a chunk and half of the
rest whole. Words that meet on both are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, functions as F

from playlytics.llm.shingles import PLAIN
from playlytics.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
PIECE = 1 << 20  # characters of a text counted at once
COUNTED = 1 << 18  # distinct words counted in a task before they are passed on


def pieces(text: str) -> Iterator[str]:
    """The text in pieces that end between words."""
    gap, at = re.compile(f"[^{LETTERS}]"), 0
    while len(text) - at > PIECE:
        found = gap.search(text, at + PIECE)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_counts(df: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """word and n, its occurrences in all texts: maximal runs of Latin letters of at least
    `min_length` letters, in which only A to Z are lower-cased."""
    long_run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches):
        import pandas as pd
        held = Counter()

        def passed_on():
            rows = pd.DataFrame({"word": list(held), "n": list(held.values())})
            held.clear()
            return rows

        for batch in batches:
            for body in batch[text]:
                for piece in pieces(body or ""):
                    plain = piece.encode("utf-8", "replace").translate(PLAIN).decode("utf-8")
                    held.update(long_run.findall(plain))
                    if len(held) >= COUNTED:
                        yield passed_on()
        if held:
            yield passed_on()

    return df.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chunk_keys(longer: int) -> Column:
    """A key for each way in which a chunk and half of the rest can stay whole, when a word is
    compared with one shorter by `longer` letters (0 or 1): the columns word and length."""
    size = F.col("length") - longer
    half = F.floor(size / 2).cast("int")

    def part(start: Column | int, count: Column) -> Column:
        return F.substring("word", F.lit(1) + start, count)

    def cut(which: int, kept: Column, start: Column | int, count: Column) -> list[Column]:
        # The rest runs from `start` over `count` letters, and one more in a longer word.
        first = F.floor(count / 2).cast("int")
        return [F.xxhash64(size, F.lit(which), kept, part(start, first)),
                F.xxhash64(size, F.lit(which + 1), kept, part(start + first + longer, count - first))]

    return F.array(*cut(0, part(0, half), half, size - half),
                   *cut(2, part(half + longer, size - half), F.lit(0), half))


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: all pairs of words that differ by one inserted, deleted or
    replaced letter, in both directions. `words`: word and n, each word once."""
    sized = words.withColumn("length", F.char_length("word"))

    def keyed(longer: int) -> DataFrame:
        return sized.select(F.struct("word", "n").alias("one"), F.lit(longer).alias("longer"),
                            F.explode(chunk_keys(longer)).alias("key"))

    chunks = keyed(0).select("key", F.col("one").alias("other"))
    offered = keyed(0).union(keyed(1))
    met = offered.join(chunks, "key").where(
        ((F.col("longer") == 1) | (F.col("one.word") < F.col("other.word")))
        & (F.levenshtein("one.word", "other.word", 1) == 1))
    pairs = met.select("one", "other").distinct()
    ends = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"),
                                                                F.col("one").alias("other"))))
    return pairs.select(ends.alias("pair")).select(
        F.col("pair.one.word").alias("word"), F.col("pair.other.word").alias("near"),
        F.col("pair.other.n").alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the last form that following `form` from each word reaches. Every round
    doubles the steps taken; a form is several times as frequent as its word, so the chains
    are short."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not moved.where("moved").limit(1).count():
            return moved.drop("moved")
        reached = moved.drop("moved")


def spelling_forms(df: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """One row for each word of at least `min_length` letters and `min_count` occurrences.

    n, and n_near, the number of such words one edit away. form is the most frequent of them
    (the first in code-point order, if several are) if it occurs at least `ratio` times as often
    as the word, else null, and form_n its occurrences. root is the last form reached that way,
    or the word itself.

    Null and empty texts have no words, repeated rows count each, and a table without words
    gives no rows.
    """
    words = stored(word_counts(df, text, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(words.join(nearest, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, -F.col("best.order")).alias("form_n")), "forms")
    last = roots(formed.where("form IS NOT NULL"))
    return formed.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
