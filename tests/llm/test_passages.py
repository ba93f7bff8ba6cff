import random

import numpy as np
import pytest

from playlytics.llm.paragraphs import BANDS, band_keys
from playlytics.llm.passages import repeated_passages


def test_every_shared_passage_is_found_and_nothing_else(spark):
    # Texts made up for the test: passages of 50 words at any place in otherwise different texts.
    rng = random.Random(2)

    def words(n):
        return [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]

    rows, wanted = [], set()
    for i in range(60):
        shared = words(50)
        for doc in (2 * i, 2 * i + 1):
            before = rng.randrange(80)
            rows.append((doc, " ".join(words(before) + shared + words(rng.randrange(80)))))
            wanted.add(doc)
    rows += [(1000 + i, " ".join(words(200))) for i in range(30)]
    half = words(24)
    rows += [(2000 + i, " ".join(words(60) + half + words(60))) for i in range(9)]
    rows += [(3000, None), (3001, ""), (None, rows[0][1]), (3002, "a " * 5000), (3003, "A " * 300), rows[5]]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == wanted | {3002, 3003}
    texts = dict(rows)
    for r in found:
        own = " ".join(texts[r.doc_id].lower().split()[r.first_word:r.first_word + 25])
        assert r.n_words >= 25 and own in texts[r.kept_in].lower() and r.removed == (r.doc_id != r.kept_in)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("share,least,most", [(0.8, 0.98, 1), (0.3, 0, 0.15)])
def test_bands_meet_as_often_as_they_should(share, least, most):
    rng = np.random.default_rng(4)
    met = 0
    for _ in range(400):
        both, rest = round(100 * share), 100 - round(100 * share)
        common, one, other = np.split(rng.integers(0, 2 ** 63, both + rest, np.uint64), [both, both + rest // 2])
        met += bool(set(band_keys(np.append(common, one))) & set(band_keys(np.append(common, other))))
    assert BANDS == 16 and least <= met / 400 <= most
