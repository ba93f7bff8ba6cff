"""CSV export files, given line by line, parsed by each file's own header.

Lines are split on commas outside double quotes with built-in functions, so the whole
parse stays in the JVM. Each file's header (its line 1) is joined to its data
lines by file name; the header table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playlytics.schemas import CSV_EVENT_COLUMNS

_INTEGER = r"^-?\d+$"
_INTEGER_COLUMNS = ("playback_position_sec", "total_duration_sec")


def clean_line(c="line") -> F.Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), "\r$", "")


def split_fields(c, close_quotes: bool = False) -> F.Column:
    """Fields of a CSV line: quotes removed, doubled quotes made single, unquoted empty
    fields NULL. A line with an unclosed quote gives NULL, or has the quote closed at its end.

    Of the pieces between the line's quotes, every second one lies inside quotes. Only
    commas in the others separate fields; they become line breaks, which no line holds.
    """
    if close_quotes:
        c = F.col(c) if isinstance(c, str) else c
        c = F.when(F.size(F.split(c, '"', -1)) % 2 == 0, F.concat(c, F.lit('"'))).otherwise(c)
    pieces = F.split(c, '"', -1)
    marked = F.array_join(F.transform(pieces, lambda piece, i: F.when(
        i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)), '"')

    def unquote(x):
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(x == "", F.lit(None)).when(quoted, inner).otherwise(x)

    return F.when(F.size(pieces) % 2 == 1, F.transform(F.split(marked, "\n", -1), unquote))


def parse_csv_lines(lines: DataFrame, columns: list[str] = CSV_EVENT_COLUMNS
                    ) -> tuple[DataFrame, DataFrame]:
    """(parsed event rows, rejected lines).

    Blank lines are skipped. A data line whose field count differs from its header's is
    rejected with its file name, line number and text, and so is one with an unclosed quote.
    """
    cleaned = lines.withColumn("_text", clean_line("line"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("_text")).alias("_header"))
    data = (cleaned.where((F.col("line_no") > 1) & ~F.col("_text").rlike(r"^\s*$"))
            .withColumn("_fields", split_fields(F.col("_text"))))
    joined = data.join(headers, "file_name", "left")
    ok = F.size("_fields") == F.size("_header")
    good = joined.where(ok)
    rejects = joined.where(~F.coalesce(ok, F.lit(False))).select("file_name", "line_no", "line")

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("_header"), name)
        return F.when(pos > 0, F.nullif(F.element_at(F.col("_fields"), pos.cast("int")), F.lit("")))

    out = []
    for name in columns:
        value = field(name)
        if name in _INTEGER_COLUMNS:
            value = F.when(value.rlike(_INTEGER), value.try_cast("long"))
        out.append(value.alias(name))
    return good.select("file_name", "line_no", *out), rejects
