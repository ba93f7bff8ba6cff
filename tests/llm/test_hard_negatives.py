import math

import numpy as np
import pytest

from playlytics.llm import hard_negatives as hard


def brute_force(rows, every, k):
    rows = {i: (label, [math.floor(256 * x) for x in own]) for i, label, own in rows
            if None not in (i, label, own) and all(x is not None and math.isfinite(x) for x in own)}
    result = []
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        scores = sorted((-int(sum(a * b for a, b in zip(vector, own))), i, own_label)
                        for i, (own_label, own) in rows.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:k]:
            fits = [s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            result += [(anchor, i, rank, other, -positive, -score)
                       for rank, (score, other, _) in enumerate(fits[:k], 1)]
    return sorted(result)


SCHEMA = "vec_id long, label int, embedding array<float>, id long"


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, spread):
    # Vectors made up for the test: clusters, many copies of one, and rows that take no part.
    monkeypatch.setattr(hard, "ROWS", 64)
    monkeypatch.setattr(hard, "WINDOWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + spread * rng.normal(size=12)).astype(np.float32).tolist())
            for i in range(300)]
    rows += [(i, i % 4, rows[0][2]) for i in range(300, 400)]
    rows += [(400, None, rows[1][2]), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [float("nan")]),
             (440, 1, [float("inf")]), (None, 1, rows[1][2]), (450, 2, []), (460, 2, [0.5])]
    df = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(5)
    found = hard.hard_negatives(df, every=10).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 5)
    assert found
    assert hard.hard_negatives(df.union(df), every=10).count() == len(found)


def test_tables_without_rows_give_none(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard.hard_negatives(spark.createDataFrame([(None, None, None, 1)], SCHEMA)).count() == 0
