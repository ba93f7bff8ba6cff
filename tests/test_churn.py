"""Churn chances on made-up habits and on the weeks of the tables."""

import datetime as dt

from playlytics.operators.churn import churn_risk
from playlytics.operators.counts import iso_dated
from playlytics.sources import read_raw_table

AS_OF = dt.datetime(2026, 1, 28, tzinfo=dt.timezone.utc)


def habits(later=()):
    """Events made up for the test: in past weeks busy users left and quiet ones stayed."""
    rows = []
    for week in (1, 2, 3):
        start = AS_OF - dt.timedelta(days=7 * week)
        for n in range(30):
            rows += [(f"busy{week}-{n}", start - dt.timedelta(hours=h + 1)) for h in range(20)]
    for n in range(30):
        rows += [(f"quiet{n}", AS_OF - dt.timedelta(days=7 * week + 1)) for week in range(4)]
        rows += [(f"new{n}", AS_OF - dt.timedelta(hours=h + 1)) for h in range(20)]
    return [(user, time.isoformat()) for user, time in [*rows, *later]] + [("junk", "soon"), ("junk", None)]


def chances(spark, rows):
    events = spark.createDataFrame(rows, "user_id string, event_timestamp string")
    return {r.user_id: r.churn_probability for r in churn_risk(events, AS_OF).collect()}


def test_chances_follow_what_happened_in_past_weeks(spark):
    got = chances(spark, habits())
    assert set(got) == {f"{kind}{n}" for kind in ("quiet", "new") for n in range(30)}
    assert all(0 <= chance <= 1 for chance in got.values())
    assert min(got[f"new{n}"] for n in range(30)) > max(got[f"quiet{n}"] for n in range(30))
    later = [(f"quiet{n}", AS_OF + dt.timedelta(hours=n)) for n in range(30)]
    again = chances(spark, habits(later))
    assert all(abs(again[user] - got[user]) < 1e-9 for user in got) and len(again) == len(got)


def test_users_without_a_past_get_an_even_chance(spark):
    assert chances(spark, []) == {}
    got = chances(spark, [("u1", "2026-01-27T10:00:00Z"), ("u2", "2026-01-28T00:00:00Z")])
    assert list(got) == ["u1"] and abs(got["u1"] - 0.5) < 1e-6


def test_leavers_of_a_known_week_score_higher(spark, sf001):
    events, as_of = read_raw_table(spark, sf001, "player_events"), dt.datetime(2026, 1, 21, tzinfo=dt.timezone.utc)
    got = {r.user_id: r.churn_probability for r in churn_risk(events, as_of).collect()}
    back = {r.user_id for r in iso_dated(events).where(
        "event_ts >= '2026-01-21T00:00:00Z' AND event_ts < '2026-01-28T00:00:00Z'").select("user_id").distinct().collect()}
    left, stayed = ([p for u, p in got.items() if (u in back) == kept] for kept in (False, True))
    higher = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / len(left) / len(stayed)
    assert higher > 0.65
    assert abs(sum(got.values()) / len(got) - len(left) / len(got)) < 0.1
