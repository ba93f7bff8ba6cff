"""Copies for analysts: what is hidden, what still belongs together."""

import hashlib
from collections import Counter, defaultdict

import pytest

from playlytics.operators.sharing import HIDDEN, SHARED, shareable_events
from playlytics.sources import read_raw_table

KEY = b"a key made up for this test"


def test_tokens_hide_ids_and_keep_them_apart(spark, odd):
    events = read_raw_table(spark, odd, "player_events")
    rows = [r.asDict() for r in events.select(*SHARED).collect()]
    copy = [r.asDict() for r in shareable_events(events, KEY, min_users=2).collect()]
    users = defaultdict(set)
    for row in rows:
        users[row["search_query"]].add(row["user_id"])
    ids = [(c, v) for c in HIDDEN for v in {r[c] for r in rows} - {None}]
    single = spark.createDataFrame([{**dict.fromkeys(SHARED), c: v} for c, v in ids], events.select(*SHARED).schema)
    tokens = {(c, v): row[c] for (c, v), row in zip(ids, shareable_events(single, KEY).collect())}
    assert len(set(tokens.values())) == len(tokens)
    assert not {hashlib.sha256(v.encode()).hexdigest() for _, v in tokens} & set(tokens.values())
    want = Counter(tuple(
        tokens.get((c, r[c])) if c in HIDDEN else
        None if c == "search_query" and len(users[r[c]]) < 2 else r[c] for c in SHARED) for r in rows)
    assert Counter(tuple(r[c] for c in SHARED) for r in copy) == want


def test_the_key_decides_the_tokens(spark, sf0001):
    events = read_raw_table(spark, sf0001, "player_events").limit(50)

    def users(key):
        return {r.user_id for r in shareable_events(events, key).collect()}

    assert users(KEY) == users(KEY) and not users(KEY) & users(KEY + b"!")
    with pytest.raises(ValueError):
        shareable_events(events, b"short")
