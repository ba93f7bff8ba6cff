"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Every rule compares one share of a text with a cutoff and rejects what lies above. The
cutoffs come from labelled documents. They move together along one fixed path from lenient
to strict, and each stratum (by default a language) takes the strictest step for which an
exact binomial test still shows, with the wanted confidence, that all rules together lose no
more than the allowed share of its good documents. The first failure ends the search, so
that trying many steps needs no correction; over strata, the error is split evenly
(Bonferroni). A stratum with too few labels to prove anything keeps all its documents: with
four strata, 2 % and a confidence of 95 %, it takes 217 good ones.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Rule: numerator and denominator of the share it looks at.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_punctuation", "n_capitals", "n_lines",
          "n_dup_lines", "n_repeat_words"]
# Cutoffs halfway along the path. Few good texts have many symbols; refrains and lists repeat.
HALFWAY = {"symbols": 0.1, "punctuation": 0.2, "capitals": 0.3, "repeated_words": 0.5,
           "repeated_lines": 0.5}
STEPS = 100
PATH = {rule: [cutoff ** (2 * i / STEPS) for i in range(1, STEPS + 1)] for rule, cutoff in HALFWAY.items()}


def text_counts(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text. Words stand between ASCII white space."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) > len(set(windows)):
        times, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    ascii_letters = text.encode("ascii", "ignore")
    plain = len(ascii_letters.translate(None, ASCII_PUNCTUATION))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(ascii_letters) - plain, sum(map(str.isupper, text)), len(lines),
            len(lines) - len(set(lines)), repeated)


ASCII_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def with_text_counts(df: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """`df` with a struct of COUNTS for each whole text in column `name`. Null texts count
    as empty."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    # Else Spark may count the same texts again for a condition on the counts.
    once = counted.asNondeterministic()
    return df.withColumn(name, once(F.coalesce(F.col(text), F.lit(""))))


def share(rule: str, counts: str):
    """A rule's share of a text, 0 for a text without words."""
    part, whole = (F.col(counts)[c] for c in RULES[rule])
    return F.when(whole > 0, part / whole).otherwise(0.0)


def at_most(k: int, n: int, p: float) -> float:
    """The exact chance of k or fewer hits in n independent trials of chance p."""
    if k >= n * p:
        return 1.0  # a half at least: never a proof
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def steps_passed(rule: str, counts: str):
    """How many steps of the path a text passes before the rule rejects it."""
    return F.size(F.filter(F.array(*map(F.lit, PATH[rule])), lambda cutoff: share(rule, counts) <= cutoff))


def strictest_step(passed: dict[int, int], share: float, error: float) -> int:
    """The last step of the path proven to lose at most `share` of the good documents, 0 if
    none is. passed[i]: how many of them pass i steps and no more."""
    n, lost = sum(passed.values()), 0
    for step in range(1, STEPS + 1):
        lost += passed.get(step - 1, 0)
        if at_most(lost, n, share) > error:
            return step - 1
    return STEPS


def choose_cutoffs(labelled: DataFrame, max_rejected: float = 0.02, confidence: float = 0.95,
                   stratum: str = "lang", counts: str = "counts") -> DataFrame:
    """One row per stratum with a struct `cutoffs`, which holds a cutoff or null per rule.

    `labelled` has the stratum, the counts and a column `good` (1 or 0) for each labelled
    document; rows without a label are left out. All rules together lose at most
    `max_rejected` of the good documents of each stratum, with `confidence` for all
    strata at once. What the base checks reject anyway is not lost to the rules. A null
    stratum is the same as an empty one.
    """
    steps = F.least(*(steps_passed(rule, counts) for rule in PATH))
    by_steps = labelled.where(F.col("good") == 1).groupBy(
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.when(base_failed(counts), STEPS).otherwise(steps).alias("steps")).agg(F.count("*").alias("n"))
    by_stratum = by_steps.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("steps", "n"))).alias("passed"))
    strata = by_steps.select(F.count_distinct("stratum").alias("strata"))

    @F.pandas_udf("int")
    def chosen(passed: pd.Series, strata: pd.Series) -> pd.Series:
        return pd.Series([strictest_step(dict(found), max_rejected, (1 - confidence) / n)
                          for found, n in zip(passed, strata)], dtype="int32")

    # `strata` is a single row.
    return by_stratum.crossJoin(F.broadcast(strata)).withColumn("step", chosen("passed", "strata")).select(
        "stratum", F.struct(*(F.when(F.col("step") > 0, F.get(F.array(*map(F.lit, path)), F.col(
            "step") - 1)).alias(rule) for rule, path in PATH.items())).alias("cutoffs"))


def with_verdicts(df: DataFrame, cutoffs: DataFrame, stratum: str = "lang",
                  counts: str = "counts", name: str = "broken_rules") -> DataFrame:
    """`df` with the names of the rules that each row breaks in column `name`: an empty
    list for a good text, and for any text of a stratum without cutoffs."""
    rules = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    joined = df.join(rules, F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col(
        "_stratum"), "left")
    broken = F.array_compact(F.array(*(F.when(
        share(r, counts) > F.col("_cutoffs")[r], F.lit(r)) for r in RULES)))
    return joined.withColumn(name, broken).drop("_stratum", "_cutoffs")


def labels_by_document(labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """One row per labelled key with `good`; a document labelled both ways isn't good."""
    return labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(key).alias("_labelled")).agg(F.min(label).alias("good"))


def judge(df: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
          **risk: float) -> DataFrame:
    """`df`, which has the counts, with the rules that each row breaks (see
    `with_verdicts`), under cutoffs learnt from those of its rows that `labels` covers."""
    known = df.select(key, stratum, "counts").join(
        labels_by_document(labels, key), F.col(key) == F.col("_labelled"))
    return with_verdicts(df, choose_cutoffs(known, stratum=stratum, **risk), stratum)


def base_failed(counts: str = "counts"):
    """Too short to judge, or more than half of its words in repeated three-word windows."""
    c = F.col(counts)
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
