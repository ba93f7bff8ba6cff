import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from playlytics.llm import jaccard_join, links, paragraphs
from playlytics.llm.tables import stored


@pytest.mark.parametrize("crowd,block", [(32, 256), (1, 5)])
def test_crowded_keys_lose_no_link(spark, monkeypatch, crowd, block):
    # Texts made up for the test: copies of a few texts with so many words changed that some
    # pairs are just similar enough, and others just not.
    monkeypatch.setattr(links, "CROWD", crowd)
    monkeypatch.setattr(links, "BLOCK", block)
    monkeypatch.setattr(links, "PARTNER_ROUNDS", 1)
    rng, texts = random.Random(6), []
    for group in range(3):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
        for _ in range(45):
            own = list(base)
            for _ in range(rng.randrange(1, 5)):
                own[rng.randrange(120)] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(df).collect()}
    assert found == dict(enumerate(label)) and 3 < len(set(label)) < len(texts)


def test_paragraphs_on_crowded_bands_are_compared(spark, monkeypatch):
    # Paragraphs made up for the test: copies of one with a word changed in each.
    monkeypatch.setattr(links, "CROWD", 1)
    monkeypatch.setattr(links, "PARTNER_ROUNDS", 0)
    texts = [" ".join(f"x{n}" if i == n + 50 else f"w{i}" for i in range(100)) for n in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraphs.repeated_paragraphs(df).collect()
    assert {r.doc_id for r in found} == set(range(12)) and sum(not r.removed for r in found) == 1


def test_counting_shingles_takes_little_more_memory_than_they_do():
    rng = np.random.default_rng(3)
    rare, often = rng.permutation(1 << 18).astype(np.uint64), np.repeat(np.uint64(7), 4)
    values = np.concatenate([rare, often])
    tracemalloc.start()
    found = jaccard_join.found_often(values)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_dict("list") == {"shingle": [7], "n": [5]}
    assert most < values.nbytes / 2


def test_storing_a_table_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        names = (str(block.name()) for block in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            blocks.getAllBlocks()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffled()
    table = stored(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:  # removed in the background
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000


def test_comparing_a_block_takes_little_memory_however_many_keys_it_has():
    # Each two neighbours have 200 keys of their own, and all items the crowded key 7.
    keys = [np.append(7, 100 + item // 2 * 200 + np.arange(200)) for item in range(400)]
    rows = pd.DataFrame({"key": 7, "low": 0, "high": 0, "part": 0, "item": range(400), "label": range(400), "need": 2,
                         "size": 201, "keys": keys, "ats": [np.arange(201)] * 400,
                         "marks": [np.arange(201) == 0] * 400})
    tracemalloc.start()
    found = links.pairs_in_block(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(zip(found["one"], found["other"])) == [(i, i + 1) for i in range(0, 400, 2)]
    assert most < 40e6


def test_shared_keys_deals_the_entries_once(spark):
    entries = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3), (3, 3)], "key long, item long")
    shared = links.shared_keys(entries)
    assert sorted(map(tuple, shared.select("key", "item", "held").collect())) == [(1, 1, 2), (1, 2, 2)]
    assert shared._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1
