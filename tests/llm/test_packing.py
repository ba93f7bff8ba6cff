import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st

from playlytics.llm.packing import best_fit, encoder, pack, sequences, token_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, room):
    """Sequences that best fit opens, with documents taken singly, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gap = min(fits) if fits else room
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 60), max_size=120))
def test_bulk_steps_open_as_many_sequences_as_single_ones(lengths):
    counts = Counter(lengths)
    places = best_fit(counts, 60)
    used = {}
    for length, number in counts.items():
        own = [p for p in places if p[0] == length]
        for rank in range(number):
            _, begin, first, each, offset = max(p for p in own if p[1] <= rank)
            used.setdefault(first + (rank - begin) // each, []).append(
                (offset + (rank - begin) % each * length, length))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 60
    assert len(used) == one_by_one(lengths, 60)


TEXTS = [None, "", " ", "it's  a\ttest, Ünïcode and 12 日本語", "x" * 3000, "one two three " * 40,
         "one two three " * 40, "a b́ <|endoftext|> c"]


def test_pieces_hold_the_ids_of_whole_texts_and_fill_sequences(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(TEXTS)), "text": TEXTS, "piece": 1}))
    packed = pack(token_pieces(docs, VOCABULARY, 50), 50).collect()
    for doc, text in enumerate(TEXTS):
        own = sorted((p.piece, p.start, p.length, bytes(p.ids)) for p in packed if p.doc_id == doc)
        ids = np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p[1] for p in own] == [50 * i for i in range(len(own))]
        assert all(p[2] == 50 for p in own[:-1])
    lengths = [p.length for p in packed]
    assert len({p.sequence_id for p in packed}) == one_by_one(lengths, 50)
    for sequence in {p.sequence_id for p in packed}:
        own = sorted((p.offset, p.length) for p in packed if p.sequence_id == sequence)
        assert [o for o, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1])


def test_sequences_are_put_together_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    packed = pack(token_pieces(docs, VOCABULARY, 10), 10)
    encode = encoder(VOCABULARY)
    row, = sequences(packed).collect()
    end = np.array([1], "<u4").tobytes()
    assert bytes(row.ids) == encode("a b c") + end + encode("d") + end
    assert pack(token_pieces(docs.limit(0), VOCABULARY)).count() == 0


@pytest.mark.parametrize("text", ["ΑΣ σ", "a\x1cb c\x85d", "don't<|startoftext|>x", "Übel.'s", "ÉÀÿß×a÷ ªº",
                                  "they're,it's 'tis", "ab.*'re", "e\u0301te\u0301 x\u0301."])
def test_words_are_encoded_as_in_whole_texts(text):
    from tokenizers import Tokenizer
    ids = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(VOCABULARY)(text), "<u4").tolist() == ids
