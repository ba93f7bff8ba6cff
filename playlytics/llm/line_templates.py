"""Drops lines that follow templates which recur across documents.

Lines are sorted into a tree of fixed depth, as log parsers do: first by the number of
words, then by the leading words, where words with digits or without letters count as
variable fields. A short line is told by its leading words alone, so whatever follows them
is variable too; a longer one by all its words that are not variable fields. A template
found in enough documents is page furniture, and its lines go. Lines that are mostly
variable fields, such as rows of figures, recur only if they are the same throughout.

Copies of a document share all their lines without these being furniture. So texts made
mostly of lines found elsewhere, with two such lines in a row, count as one if the least
template of these lines is the same, as it is for most copies. Templates that still recur go
from every text, however much of it they make up.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from playlytics.llm.tables import stored

DEPTH = 4  # leading words looked at
SHORT = 2 * DEPTH  # words of the longest line that its leading words tell


class Fields(dict):
    """Words as the tree sees them, by word."""

    def __missing__(self, word: str) -> str:
        if len(self) >= 25_000:
            self.clear()
        plain = word.isalpha() or any(c.isalpha() for c in word) and not any(c.isdigit() for c in word)
        seen = self[word] = word if plain else "*"
        return seen


FIELDS = Fields()


def template(line: str) -> int | None:
    """The number of a line's template, None for a line without words."""
    words = line.split()
    if not words:
        return None
    shown = list(map(FIELDS.__getitem__, words[:DEPTH] if DEPTH <= len(words) <= SHORT else words))
    if 2 * shown.count("*") > len(shown):
        shown = words  # figures, not furniture
    return xxhash.xxh3_64_intdigest(f"{len(words)} {' '.join(shown)}") - (1 << 63)


def without_lines(text: str, recurring: set[int]) -> str:
    return "\n".join(line for line in text.split("\n") if template(line) not in recurring)


def drop_recurring_lines(df: DataFrame, key: str = "doc_id", text: str = "text",
                         min_documents: int = 10, name: str = "kept_text") -> DataFrame:
    """`df` with its texts less the lines of recurring templates in column `name`.

    A template recurs if at least `min_documents` different texts have it, where copies count as
    one. Null texts stay null, and rows with the same key and text get the same result.
    """
    @F.pandas_udf("templates array<long>, sizes array<int>")
    def templates(texts: pd.Series) -> pd.DataFrame:
        split = [[line for line in t.split("\n") if line and not line.isspace()] for t in texts]
        return pd.DataFrame({"templates": [list(map(template, lines)) for lines in split],
                             "sizes": [list(map(len, lines)) for lines in split]})

    @F.pandas_udf(StringType())
    def remove(texts: pd.Series, recurring: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or found is None else without_lines(t, set(found))
                          for t, found in zip(texts, recurring)], dtype=object)

    def often(lines: DataFrame) -> DataFrame:
        return (lines.select("_template", "_hash").distinct().groupBy("_template")
                .agg(F.count("*").alias("_n")).where(F.col("_n") >= min_documents).select("_template"))

    lines = stored(
        df.where(F.col(text).isNotNull())
        .select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), templates(text).alias("_lines"))
        .select("_key", "_hash", F.aggregate("_lines.sizes", F.lit(0), lambda n, size: n + size).alias("_total"),
                F.posexplode(F.arrays_zip("_lines.templates", "_lines.sizes")).alias("_at", "_line"))
        .select("_key", "_hash", "_total", "_at", F.col("_line.templates").alias("_template"),
                F.col("_line.sizes").alias("_size")), "line-templates")
    shared = stored(lines.join(often(lines), "_template").groupBy("_key", "_hash").agg(
        F.collect_set("_template").alias("_templates"), F.max("_total").alias("_total"),
        F.collect_set(F.struct("_at", "_size")).alias("_found")), "shared-lines")
    mostly = 2 * F.aggregate("_found._size", F.lit(0), lambda n, size: n + size) > F.col("_total")
    in_a_row = F.arrays_overlap("_found._at", F.transform("_found._at", lambda at: at + 1))
    each = F.explode("_templates").alias("_template")
    recurring = often(shared.select(F.when(mostly & in_a_row, F.array_min("_templates")).otherwise(
        F.col("_hash")).alias("_hash"), each))
    found = shared.select("_key", "_hash", each).join(recurring, "_template").groupBy("_key", "_hash").agg(
        F.collect_set("_template").alias("_recurring"))
    joined = df.join(found, F.col(key).eqNullSafe(F.col("_key"))
                     & (F.xxhash64(text) == F.col("_hash")), "left")
    return joined.select(*(c for c in df.columns if c != name), remove(text, "_recurring").alias(name))
