"""Recommendations on made-up tastes and on hidden plays of the tables."""

import random

import numpy as np
from pyspark.ml.recommendation import ALSModel

from playlytics.operators import recommendations as rec
from playlytics.sources import read_raw_table


def test_users_get_titles_of_their_own_taste(spark, tmp_path):
    # Plays made up for the test: two groups of users, each with titles of its own.
    rng = random.Random(1)
    rows = [(f"{group}{user}", "play", f"{group}-{title}") for group in "ab" for user in range(100)
            for title in rng.sample(range(50), 20)]
    rows += [(None, "play", "a-1"), ("a1", "play", None), ("a1", "stop", "never-played")]
    plays = rec.title_plays(spark.createDataFrame(rows, "user_id string, event_type string, title_id string"))
    rec.learn_tastes(plays, str(tmp_path / "model"))
    found = rec.recommend(spark, str(tmp_path / "model"), plays).collect()
    assert sum(r.title_id[0] == r.user_id[0] for r in found) >= 0.9 * len(found)
    played = {(u, t) for u, _, t in rows}
    for user in {r.user_id for r in found}:
        own = sorted((r.rank, r.title_id, r.score) for r in found if r.user_id == user)
        assert [r[0] for r in own] == list(range(1, 11)) and len({r[1] for r in own}) == 10
        assert not any((user, r[1]) in played for r in own)
        assert [r[2] for r in own] == sorted((r[2] for r in own), reverse=True)
    assert len(found) == 2000


def test_users_who_played_nearly_everything_get_the_rest(spark, tmp_path):
    rows = [("u1", f"t{i}", 1) for i in range(12)] + [("u2", f"t{i}", 2) for i in range(3, 14)]
    plays = spark.createDataFrame(rows, "user_id string, title_id string, plays long")
    rec.learn_tastes(plays, str(tmp_path / "model"), rank=2)
    found = rec.recommend(spark, str(tmp_path / "model"), plays).collect()
    assert {u: {r.title_id for r in found if r.user_id == u} for u in ("u1", "u2")} == {
        "u1": {"t12", "t13"}, "u2": {"t0", "t1", "t2"}}
    assert rec.recommend(spark, str(tmp_path / "model"), plays.limit(0)).count() == 0


def test_hidden_plays_are_found_more_often_than_by_chance(spark, sf001, tmp_path):
    plays = rec.title_plays(read_raw_table(spark, sf001, "player_events"))
    quality = rec.quality_on_hidden_plays(plays, str(tmp_path / "model")).first()
    assert quality.users > 100 and quality.found > quality.by_chance


def test_few_titles_are_scored_and_none_is_missed(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    plays = rec.title_plays(read_raw_table(spark, sf001, "player_events")).checkpoint()
    rec.learn_tastes(plays, path)
    met, search = [], rec.best_in_blocks

    def counted(users, titles, best):
        met.append(users.count())
        return search(users, titles, best)

    monkeypatch.setattr(rec, "BLOCK", 16)
    monkeypatch.setattr(rec, "USERS", 100)
    monkeypatch.setattr(rec, "best_in_blocks", counted)
    found = {}
    for r in rec.recommend(spark, path, plays, best=3).orderBy("rank").collect():
        found.setdefault(r.user_id, []).append((r.title_id, r.score))

    model = ALSModel.load(f"{path}/factors")

    def vectors(names, column, factors):
        names = spark.read.parquet(f"{path}/{names}").withColumnRenamed(column, "id")
        return {r[f"{column}_id"]: np.array(r.features) for r in names.join(factors, "id").collect()}

    users, titles = vectors("users", "user", model.userFactors), vectors("titles", "title", model.itemFactors)
    played = {(r.user_id, r.title_id) for r in plays.collect()}
    assert found.keys() == users.keys()
    for user, vector in users.items():
        scores = {title: vector @ other for title, other in titles.items() if (user, title) not in played}
        assert np.allclose([score for _, score in found[user]], sorted(scores.values(), reverse=True)[:3], atol=1e-5)
        assert np.allclose([score for _, score in found[user]], [scores[title] for title, _ in found[user]], atol=1e-5)
    assert len(titles) > 5 * 16 and sum(met) < 0.6 * len(users) * len(titles) / 16
