"""Operators that work on one text at a time, against the libraries or plain code."""

import base64
import os
import random
from collections import Counter

import pytest

from playlytics.llm import byte_bpe, decontamination, quality_rules, substrings, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")
SCHEMA = "doc_id long, text string, lang string, n_tokens string, found string, counts string"


def texts():
    # Random text made up for the tests, with long runs, odd characters and special strings.
    rng = random.Random(7)
    letters = "aeinorst  .,\nTHE10é漢😀<|"
    return ["", " ", "a" * 3000, " " * 2000 + "x", "<s> hi </s><|endoftext|>", "don't\r\n\t  stop",
            "\x00½²x", *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(800))]


@pytest.fixture(scope="module")
def rows(spark):
    """Texts with a null, a repeated row and columns named like those that operators add."""
    data = [(i, t, "en", "x", "y", "z") for i, t in enumerate([None, *texts()])]
    return spark.createDataFrame([*data, data[-1]], SCHEMA).repartition(3)


@needs_tokenizers
def test_frequent_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 50)
    encoder, encoded = byte_bpe.ByteEncoder(byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))), []
    plain = encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda piece: encoded.append(piece) or plain(piece))
    encoder.encode("".join(f" unwatchable {number}" for number in range(500)))
    assert encoded.count(" unwatchable") == 1


@needs_tokenizers
def test_token_counts_equal_the_library(rows):
    import sentencepiece
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = token_counts.with_token_counts(rows, path).collect()
    assert len(counted) == len(texts()) + 2
    for row in counted:
        assert row["n_tokens"] == len(library.encode(row["text"] or "")), row["text"]


@needs_tokenizers
def test_token_ids_equal_the_library_and_decode_to_the_text(rows):
    import tiktoken
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(path).splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(rows, path)
    for row in byte_bpe.decode_tokens(encoded, path, name="back").collect():
        assert row["tokens"] == library.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")


def plain_hits(items, words, window):
    hits, found = set(), set()
    for key, own in items:
        for i in range(max(1, len(own) - window + 1)) if own else ():
            phrase = own[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hits |= set(range(at, at + len(phrase)))
                    found.add(key)
    return hits, found


@pytest.mark.parametrize("block_words", [1 << 20, 5])
def test_contamination_equals_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)  # one block or several
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for i in range(6)] + [(7, None), (None, "a b")]
    docs = [(i, " ".join(rng.choices("aBcd", weights=[5, 5, 1, 1], k=rng.randint(0, 40)))) for i in range(60)]
    df = spark.createDataFrame([*docs, (99, None)], "doc_id long, text string").withColumnRenamed("doc_id", "found_in")
    found = decontamination.with_contamination(df, spark.createDataFrame(items, "item_id long, text string"), 3)
    split = [(str(k), decontamination.words_of(t)) for k, t in items if k is not None and t]
    for row in found.withColumn("cut", decontamination.remove_spans(
            decontamination.F.coalesce("text", decontamination.F.lit("")), "found.spans")).collect():
        words = decontamination.words_of(row["text"] or "")
        hits, keys = plain_hits(split, words, 3)
        assert {i for a, b in row["found"]["spans"] for i in range(a, b)} == hits
        assert row["found"]["items"] == sorted(keys)
        assert decontamination.words_of(row["cut"]) == [w for i, w in enumerate(words) if i not in hits]


def test_no_items_and_no_documents(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.with_contamination(docs, empty).first()["found"]["spans"] == []
    assert decontamination.with_contamination(docs.limit(0), empty).count() == 0


def test_text_counts():
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts("a b c\na b c\n\n#1 A")))
    assert counts == {"n_words": 8, "word_chars": 9, "n_symbols": 1, "n_punctuation": 1, "n_capitals": 1,
                      "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 6}


def test_cutoffs_lose_few_good_documents(spark):
    # Labels made up for the test: junk is full of symbols, good text rarely has any.
    def row(i, good, share):
        return (i, "en", good, (100, 1000, int(share * 1000), 0, 0, 5, 0, 0))
    rng = random.Random(1)
    rows = [row(i, 1, 0.3 if rng.random() < 0.001 else rng.random() / 20) for i in range(8000)]
    rows += [row(i, 0, 0.5) for i in range(8000, 9000)] + [(9001, None, 1, (100, 1000, 990, 0, 0, 5, 0, 0))]
    counts = ", ".join(f"{c}: long" for c in quality_rules.COUNTS)
    df = spark.createDataFrame(rows, f"doc_id long, lang string, good int, counts struct<{counts}>")
    labels = df.select("doc_id", df["good"].alias("quality"))
    judged = quality_rules.judge(df.drop("good"), labels.union(labels)).collect()
    lost = [r for r in judged if r["broken_rules"] and r["doc_id"] < 8000]
    assert len(lost) <= 0.02 * 8000
    assert all(r["broken_rules"] == ["symbols"] for r in judged if 8000 <= r["doc_id"] < 9000)
    assert all(not r["broken_rules"] for r in judged if r["doc_id"] == 9001)  # too few labels in its language


def test_217_good_labels_in_each_of_four_languages_prove_cutoffs(spark):
    # Labels made up for the test. Some good texts fail the base checks, which costs the rules nothing.
    good, short, junk = (100, 1000, 0, 0, 0, 5, 0, 0), (10, 50, 40, 0, 0, 1, 0, 0), (100, 1000, 300, 0, 0, 5, 0, 0)
    rows = [(lang, 1, short if i < 9 else good) for lang, n in (("de", 217), ("en", 400), ("es", 217), ("fr", 216))
            for i in range(n)] + [(lang, 0, junk) for lang in ("de", "en", "es", "fr")]
    counts = ", ".join(f"{c}: long" for c in quality_rules.COUNTS)
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                               f"doc_id long, lang string, good int, counts struct<{counts}>")
    judged = quality_rules.judge(df, df.select("doc_id", df["good"].alias("quality")))
    kept = judged.where("good = 0 AND size(broken_rules) = 0").collect()
    assert [r["lang"] for r in kept] == ["fr"]


def test_binomial_tail_is_exact():
    from math import comb
    for n, k, p in [(50, 0, 0.1), (200, 3, 0.05), (1000, 10, 0.02)]:
        exact = sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert abs(quality_rules.at_most(k, n, p) - exact) < 1e-9


def test_repeated_substrings_equal_plain_search(spark):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdé ", k=700))
    data = ["".join(rng.choices("abcd ", k=rng.randint(0, 900))) for _ in range(12)]
    data += [data[0], data[1] + passage, passage[:500] + data[2], passage[250:] + data[3] + passage[:450],
             "The " * 300, "The " * 250 + "end", "", passage[:390]]
    df = spark.createDataFrame([*enumerate(data), (99, None)], "doc_id long, text string").repartition(3)
    bodies = [t.encode() for t in data]
    times = Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    got = {r["doc_id"]: r for r in substrings.without_repeats(df).collect()}
    assert len(got) == len(data) + 1 and got[99]["n_removed"] == 0
    for i, body in enumerate(bodies):
        gone = {k for at in range(len(body) - 399) if times[body[at:at + 400]] > 1 for k in range(at, at + 400)}
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(body) if k not in gone), i
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
