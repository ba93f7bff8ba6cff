"""Queries without an exact SQL statement, checked on the sf0.01 and odd tables against
brute-force Python versions, exact round trips and stated error bounds."""

import csv
import io
import math
import os

import pytest
from playlytics.plans import reports
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _pandas(folder, name):
    import pandas as pd
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_title_reach_and_daily_users_within_bounds(spark, folder):
    pe = _pandas(folder, "player_events")
    exact = pe.groupby("title_id", dropna=False)["user_id"].nunique()
    got = {r.title_id: r.approx_users for r in reports.approx_title_reach(spark, folder).collect()}
    assert len(got) == len(exact)
    for title, want in exact.items():
        key = None if (isinstance(title, float) and math.isnan(title)) else title
        est = got[key]
        assert abs(est - want) <= 0.05 * want
        if want <= 100:
            assert est == want
    dated = reports.approx_daily_active_users(spark, folder).collect()
    daily = {r.event_date: r.approx_users for r in dated}
    exact_daily = {r.event_date: r.active_users
                   for r in reports.daily_active_users(spark, folder).collect()}
    assert set(daily) == set(exact_daily)
    for d, want in exact_daily.items():
        assert abs(daily[d] - want) <= 0.05 * want


def test_position_quantiles_rank_bounds(spark, folder):
    pe = _pandas(folder, "player_events")
    stops = pe[(pe.event_type == "stop") & pe.position_seconds.notna()
               & (pe.position_seconds >= 0) & (pe.position_seconds <= 9_999_998)]
    groups = {(None if not isinstance(k, str) else k): sorted(v.astype(int))
              for k, v in stops.groupby("title_id", dropna=False)["position_seconds"]}
    rows = reports.approx_position_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r.title_id]
        n = len(values)
        assert r.stops == n
        for p, got in [(0.5, r.p50), (0.9, r.p90)]:
            rank = max(1, math.ceil(round(p * n, 9)))
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= rank <= hi + 0.01 * n


def test_heavy_hitters_bounds_on_tables(spark, folder):
    pe = _pandas(folder, "player_events")
    plays = pe[(pe.event_type == "play") & pe.title_id.notna()]
    n = len(plays)
    exact = plays.title_id.value_counts().to_dict()
    got = {r.title_id: (r.approx_plays, r.share)
           for r in reports.approx_top_titles(spark, folder).collect()}
    for title, count in exact.items():
        if count >= 0.01 * n:
            assert title in got
    for title, (est, share) in got.items():
        assert exact[title] >= 0.009 * n
        assert abs(est - exact[title]) <= 0.001 * n
        assert abs(share - exact[title] / n) <= 0.001


def test_preview_rows_come_from_the_table(spark, folder):
    pe = _pandas(folder, "player_events")
    rows = reports.preview_events(spark, folder).collect()
    assert len(rows) == min(10, len(pe))
    keys = set(pe.event_id)
    assert all(r.event_id in keys for r in rows)


def _parse_csv_file(lines):
    """Brute-force CSV parse by the export rules, with Python's csv module."""
    header = None
    out, rejects = {}, []
    for line_no, text in sorted(lines):
        text = text.lstrip("﻿").rstrip("\r") if line_no == 1 else text.removeprefix(
            "﻿").removesuffix("\r")
        fields = next(csv.reader(io.StringIO(text))) if text.strip() else None
        if line_no == 1:
            header = fields or []
            continue
        if fields is None:
            continue
        if len(fields) != len(header):
            rejects.append(line_no)
            continue
        raw = dict(zip(header, fields))
        out[line_no] = raw
    return out, rejects


def test_households_match_union_find_on_tables(spark, folder):
    pe = _pandas(folder, "player_events")[["user_id", "profile_id"]]
    parent = {}

    def find(x):
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for user, profile in pe.itertuples(index=False):
        find(("u", user))
        if isinstance(profile, str):
            a, b = find(("u", user)), find(("p", profile))
            if a != b:
                parent[a] = b
    members = {}
    for user in pe.user_id.unique():
        members.setdefault(find(("u", user)), []).append(user)
    want = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r.user_id: (r.household_id, r.household_size)
           for r in reports.household_components(spark, folder).collect()}
    assert got == want


def test_completion_latency_against_brute_force(spark, folder):
    import pandas as pd
    from playlytics.functions import iso_time
    pe = spark.read.parquet(os.path.join(folder, "player_events.parquet")).select(
        "title_id", "user_id", "event_type", iso_time("event_timestamp").alias("ts")).where(
        "ts IS NOT NULL AND title_id IS NOT NULL AND user_id IS NOT NULL").toPandas()
    latencies = {}
    for (title, user), g in pe.groupby(["title_id", "user_id"]):
        plays = g[g.event_type == "play"].ts
        if plays.empty:
            continue
        first = plays.min()
        done = g[(g.event_type == "complete") & (g.ts >= first)].ts
        if not done.empty:
            latencies.setdefault(title, []).append((done.min() - first).total_seconds())
    rows = reports.completion_latency(spark, folder).collect()
    assert {r.title_id: r.completers for r in rows} == {t: len(v) for t, v in latencies.items()}
    for r in rows:
        values = sorted(latencies[r.title_id])
        n = len(values)
        for p, got in [(0.5, r.p50_seconds), (0.9, r.p90_seconds)]:
            rank = max(1, math.ceil(round(p * n, 9)))
            near = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert near and min(near) - 0.01 * n - 1 <= rank <= max(near) + 0.01 * n + 1
