import random
import re
from collections import Counter, defaultdict

import pytest

from playlytics.llm import spellings


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def brute_force(texts, min_length, min_count, ratio):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    rows, forms = {}, {}
    for word, n in words.items():
        found = [(-words[o], o) for o in words if near(word, o)]
        form = min(found) if found and -min(found)[0] >= ratio * n else (None, None)
        forms[word] = form[1]
        rows[word] = (form[1], n, len(found), form[0] and -form[0])
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (row[0], root, *row[1:])
    return rows


def test_forms_equal_a_comparison_of_all_words(spark):
    # Texts of words made up for the test, many of them one or two edits apart.
    rng = random.Random(5)
    base = ["abcabc", "Écolesab", "abcdefgh", "aaaaaa"]
    words = list(base)
    for _ in range(400):
        word, at = rng.choice(words), rng.randrange(6)
        letter = rng.choice("abcÉé")
        words.append(rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:],
                                 word[:at] + letter + word[at + 1:]]))
    texts = [" ".join(rng.choices(words, [1 / (1 + i) ** 1.5 for i in range(len(words))], k=300)) for _ in range(40)]
    texts += [None, "", "x" * 50, texts[0], "1abcabc2,abcabc"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: tuple(r)[1:] for r in spellings.spelling_forms(df, min_length=5, min_count=2, ratio=3).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == brute_force(texts, 5, 2, 3)
    assert len({r[1] for r in found.values()}) < len(found) and any(r[1] != r[0] for r in found.values() if r[0])


def test_long_texts_are_counted_in_pieces(spark, monkeypatch):
    text = "abcdefg hijklmn" * 50
    monkeypatch.setattr(spellings, "PIECE", 17)
    assert "".join(spellings.pieces(text)) == text
    letters = [re.findall("[a-z]+", p) for p in spellings.pieces(text)]
    assert sum(letters, []) == re.findall("[a-z]+", text)


@pytest.mark.parametrize("rows", [[], [(None,)], [("short 123",)]])
def test_texts_without_long_words_give_no_rows(spark, rows):
    assert spellings.spelling_forms(spark.createDataFrame(rows, "text string")).count() == 0
