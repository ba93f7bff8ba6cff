"""Operators that compare documents with each other, against plain code."""

import random
import zlib

import corpus_pipeline
from playlytics.llm import jaccard_join, licenses, line_templates, paragraphs, sharding

SCHEMA = "doc_id long, text string, n_words string, labels string, item string, size string"


def frame(spark, rows):
    """Rows with columns named like those that operators use themselves."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3)


def sentence(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"x{rng.randint(0, 10**6)}"
    return words


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_all_pairs(spark):
    # Texts made up for the test: copies with few and with many changes, and short ones.
    rng = random.Random(11)
    bases = [sentence(rng, rng.randint(5, 150)) for _ in range(12)]
    data = [" ".join(changed(rng, rng.choice(bases), rng.randint(0, 5))) for _ in range(150)]
    data += [" ".join(sentence(rng, 60)) for _ in range(30)] + ["one two", "ONE two", "", "one", data[0]]
    rows = [*enumerate(data), (998, None), (999, "  \n")]
    sets = {key: shingle_set(text) for key, text in rows}
    label = {key: key for key in sets}
    for _ in sets:  # the least label spreads over all links
        before = dict(label)
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    got = jaccard_join.similar_documents(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {key: len(s) for key, s in sets.items()}


def test_similar_documents_of_no_rows(spark):
    rows = jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert rows.columns == ["doc_id", "n_shingles", "component_id"] and rows.count() == 0


def test_one_of_similar_documents_stays_with_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None),
            (None, "a b c d e f"), (None, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[5], rows[6]], key=str)


def test_paragraphs_repeated_in_other_documents(spark):
    rng = random.Random(2)
    passage, own = sentence(rng, 60), [" ".join(sentence(rng, 40)) for _ in range(6)]
    near = changed(rng, passage, 1)
    rows = [(0, own[0] + "\n" + " ".join(passage)), (1, " ".join(near) + "\n" + own[1]), (2, own[2]),
            (3, own[3] + "\n" + own[3]), (4, None), (5, ""), (6, " ".join(passage))]
    got = paragraphs.repeated_paragraphs(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["kept_in"], r["removed"]) for r in got) == [
        (0, 1, 0, False), (1, 0, 0, True), (6, 0, 0, True)]


def test_recurring_line_templates_go(spark):
    rng = random.Random(4)
    own = [" ".join(sentence(rng, 30)) for _ in range(20)]
    rows = [(i, f"{own[i]}\nPage {i} of 20 printed today") for i in range(20)]
    rows += [(50 + i, "\n".join(own[0:2])) for i in range(15)] + [(90, None), (91, ""), (92, own[5])]
    got = {r["doc_id"]: r["kept_text"] for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert all(got[i] == own[i] for i in range(20))
    assert got[50] == "\n".join(own[0:2]) and got[90] is None and got[91] == ""


def test_recurring_lines_go_from_short_texts_and_copied_bodies_stay(spark):
    rng = random.Random(8)
    notice, body = " ".join(sentence(rng, 20)), [" ".join(sentence(rng, 15)) for _ in range(6)]
    rows = [(i, f"{' '.join(sentence(rng, 30))}\n{notice}") for i in range(12)]
    rows += [(20, f"own words\n{notice}"), (21, notice)]
    copies = {30 + i: "\n".join([*body[:i % 6], " ".join(sentence(rng, 15)), *body[i % 6 + 1:]]) for i in range(40)}
    got = {r["doc_id"]: r["kept_text"] for r in line_templates.drop_recurring_lines(
        frame(spark, [*rows, *copies.items()])).collect()}
    assert all(got[i] == text.split("\n")[0] for i, text in rows[:13]) and got[21] == ""
    assert {i: got[i] for i in copies} == copies


def test_shards_have_equal_bytes_and_whole_groups(spark):
    rng = random.Random(6)
    data = ["x" * rng.randint(0, 400) + str(i % 700) for i in range(2000)] + ["same text"] * 300 + [None, ""]
    got = sharding.shard_by_bytes(frame(spark, [*enumerate(data)]), 4).collect()
    assert len(got) == len(data)
    size, slots, groups = [0] * 4, [[] for _ in range(4)], {}
    for r in got:
        body = (data[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert groups.setdefault(body, r["shard"]) == r["shard"]
    assert max(size) - min(size) <= 2
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard_by_bytes(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    rows = [(0, "Some text.\nReleased under the MIT   License. The MIT license, again"), (1, None), (2, ""),
            (3, "intro\nLicensed under CC BY-NC 4.0, see file"), (4, "submit license or mit licenses"),
            (5, "GNU General Public\nLicense"), (6, "the rights of all are reserved here")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert tuple(got[0])[1:] == (11, 2, 5, 8, "mit", "mit", 1.0)
    assert tuple(got[1])[1:] == tuple(got[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (got[3]["base_labels"], got[3]["labels"]) == ("", "cc-by-nc")
    assert got[4]["n_base"] == 0 and got[4]["labels"] == ""
    assert (got[5]["base_labels"], got[5]["first_word"]) == ("gpl", 1)


def test_license_notices_wrapped_over_lines(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without", "modification, are permitted "
           "provided that the following conditions are met:")
    rows = [(0, "Some name\n\n" + "\n".join(bsd) + "\n\nother"), (1, "\n\n".join(bsd)),
            (2, "/*\n * " + "\n * ".join(bsd) + "\n *\n */"), (3, "\n *\n".join(bsd))]
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert got == {0: "bsd", 1: "", 2: "bsd", 3: ""}
