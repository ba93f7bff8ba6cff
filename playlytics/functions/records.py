"""Parsing of JSON event records carried as text.

A record is usable only when its text, without surrounding white space, is exactly one
JSON object. Spark's JSON reader stops after the first object of a line, so a line
holding two objects would silently lose the second; wrapping the text in brackets and
parsing it as an array of objects rejects both cut-off and doubled records in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from playlytics.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_data(c="data") -> Column:
    return strip_ws(_col(c))


def is_one_value(t: Column) -> Column:
    """Whether the text can stand as the value of a field, so that no bracket closes too early."""
    return F.from_json(F.concat(F.lit('{"value":'), t, F.lit("}")), "value string")["value"].isNotNull()


def parse_object(c, schema: T.StructType) -> Column:
    """The record's fields as a struct, or NULL unless the text is exactly one JSON object.

    String fields take JSON numbers as their decimal text; a value of the wrong type in a
    numeric field becomes NULL without voiding the other fields.
    """
    t = stripped_data(c)
    arr = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(schema))
    closed = ~t.rlike(r"\}\s*\]") | is_one_value(t)
    return F.when(t.startswith("{") & t.endswith("}") & (F.size(arr) == 1) & closed, arr.getItem(0))


def is_one_object(c) -> Column:
    """True when the text, without surrounding white space, is exactly one JSON object."""
    empty = T.StructType([T.StructField("__none", T.StringType(), True)])
    return parse_object(c, empty).isNotNull()


# A one-field schema for parses that only test whether a record is one JSON object; the
# parser handles it faster than an empty struct.
VALIDITY_SCHEMA = T.StructType([T.StructField("event_id", T.StringType(), True)])


def with_parsed_records(df: DataFrame, schema: T.StructType, data: str = "data",
                        integer_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse each record once and keep the pieces as columns.

    Adds ``_rec`` (the fields as a struct, NULL unless the text is exactly one JSON
    object), ``_keys`` (its top-level field names) and, when ``integer_fields`` are
    given, ``_int`` (those fields as bigint when they hold JSON integers, else NULL).
    Each step is its own projection, so the text is stripped and parsed once per record
    however many fields later read it.
    """
    out = df.withColumn("_t", stripped_data(data))
    out = out.withColumn("_arr", F.from_json(F.concat(F.lit("["), F.col("_t"), F.lit("]")),
                                             T.ArrayType(schema)))
    # A bracket after an object may close the added one early, and hide what follows it.
    closed = ~F.col("_t").rlike(r"\}\s*\]") | is_one_value(F.col("_t"))
    one = F.col("_t").startswith("{") & F.col("_t").endswith("}") & (F.size("_arr") == 1) & closed
    out = out.withColumn("_one", F.coalesce(one, F.lit(False)))
    out = out.withColumns({
        "_rec": F.when(F.col("_one"), F.col("_arr").getItem(0)),
        "_keys": F.when(F.col("_one"), F.json_object_keys(F.col("_t")))})
    if integer_fields:
        ints = T.StructType([T.StructField(n, T.LongType(), True) for n in integer_fields])
        out = out.withColumn("_int", F.when(F.col("_one"), F.from_json(F.col("_t"), ints)))
    return out.drop("_arr")


def record_keys(c) -> Column:
    """Top-level field names of a record that is one JSON object, else NULL."""
    t = stripped_data(c)
    return F.when(is_one_object(c), F.json_object_keys(t))
