"""Helpers comparing a Spark result with rows from a DuckDB statement."""

import datetime as dt
import math
from collections import Counter


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return norm(value.item())
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    got, want = spark_rows(df), duck_rows(con, sql)
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
