"""Sessions, households and approximate aggregates against brute-force Python versions
on generated rows, with one very hot key."""

import datetime as dt
import math
import random


from playlytics.operators import households, sessions, sketches

BASE = dt.datetime(2024, 3, 1, 22, 0)


def _events(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "user_hot" if rnd.random() < 0.35 else f"user_{rnd.randint(1, 40)}"
        gap = rnd.choice([10, 60, 600, 1799, 1800, 1801, 4000, 20000])
        rows.append((user, gap, f"title_{rnd.randint(1, 9)}" if rnd.random() > 0.05 else None))
    out, clock = [], {}
    for user, gap, title in rows:
        clock[user] = clock.get(user, BASE) + dt.timedelta(seconds=gap)
        out.append((user, clock[user], title))
    # repeats and exact ties
    out += out[:50]
    return out


def _brute_sessions(rows, gap=1800):
    by_user = {}
    for user, ts, title in rows:
        by_user.setdefault(user, []).append((ts, title))
    result = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start = prev = evs[0][0]
        n, titles = 0, set()
        for ts, title in evs:
            if (ts - prev).total_seconds() > gap:
                result.add((user, start, prev, n, len(titles)))
                start, n, titles = ts, 0, set()
            n += 1
            if title is not None:
                titles.add(title)
            prev = ts
        result.add((user, start, prev, n, len(titles)))
    return result


def test_sessions_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp, title_id string")
    got = {tuple(r) for r in sessions.sessionize(df).collect()}
    assert got == _brute_sessions(rows)


def test_households_match_union_find(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        user = f"u{rnd.randint(1, 120):03d}"
        profile = None if rnd.random() < 0.1 else (
            "p_shared" if rnd.random() < 0.05 else f"p{rnd.randint(1, 150)}")
        rows.append((user, profile))
    rows.append(("u999", None))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for user, profile in rows:
        find(user)
        if profile is not None:
            a, b = find(user), find(("p", profile))
            if a != b:
                parent[a] = b
    comps = {}
    for user, _ in rows:
        comps.setdefault(find(user), set()).add(user)
    want = {u: (min(c), len(c)) for c in comps.values() for u in c}
    df = spark.createDataFrame(rows, "user_id string, profile_id string")
    got = {r.user_id: (r.household_id, r.household_size)
           for r in households.household_components(df).collect()}
    assert got == want


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    titles = (["title_7"] * 3300 + [f"title_{rnd.randint(1, 60)}" for _ in range(5000)]
              + [f"tail_{i}" for i in range(1700)])
    rnd.shuffle(titles)
    df = spark.createDataFrame([(t, "play") for t in titles], "title_id string, event_type string")
    df = df.repartition(7)
    n = len(titles)
    exact = {}
    for t in titles:
        exact[t] = exact.get(t, 0) + 1
    got = {r.title_id: (r.approx_plays, r.share)
           for r in sketches.approx_top_titles(df, counters=50).collect()}
    slack = n / 51
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
    for t, (est, share) in got.items():
        assert abs(est - exact[t]) <= slack
        assert exact[t] >= 0.01 * n - slack
        assert abs(share - est / n) < 1e-12


def test_sketch_estimates_within_bounds(spark):
    rnd = random.Random(5)
    rows = [(f"title_{rnd.randint(1, 5)}", f"user_{rnd.randint(1, 20000)}",
             "stop", rnd.randint(0, 9000)) for _ in range(40000)]
    rows += [("small", f"user_{i}", "stop", i) for i in range(90)]
    df = spark.createDataFrame(rows, "title_id string, user_id string, event_type string,"
                                     " position_seconds bigint")
    exact = {}
    for t, u, _, _ in rows:
        exact.setdefault(t, set()).add(u)
    for r in sketches.approx_title_reach(df).collect():
        want = len(exact[r.title_id])
        assert abs(r.approx_users - want) <= 0.05 * want
        if want <= 100:
            assert r.approx_users == want
    positions = {}
    for t, _, _, p in rows:
        positions.setdefault(t, []).append(p)
    for r in sketches.approx_position_quantiles(df).collect():
        values = sorted(positions[r.title_id])
        n = len(values)
        assert r.stops == n
        for p, got in [(0.5, r.p50), (0.9, r.p90)]:
            rank = math.ceil(round(p * n, 9))
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= max(rank, 1) <= hi + 0.01 * n
