"""Each stage of the corpus pipeline on small made-up documents, and a run over a folder."""

import os
import random

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from playlytics.llm.byte_bpe import SPLIT_PATTERN, read_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts int, kept_text int, found int"


def documents(spark, texts):
    """Rows with columns of their own that are named like what operators add."""
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 1, 2, 3) for i, t in texts], SCHEMA)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10 ** 6)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose("item", 12)
    spark.createDataFrame([("i1", item), (None, prose("x")), ("i2", None)], "item_id string, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    notice = "Subscribe to our newsletter today"
    texts = [(i, f"{prose(i)}\n{notice}\n{prose(-i - 1)}") for i in range(12)]
    texts += [(12, texts[0][1]), (13, None), (14, ""), (15, "too short"), (16, f"{prose(50)} {item} {prose(51)}")]
    documents(spark, texts + [texts[3]]).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_do_their_work_and_keep_columns(spark, folder):
    docs, lengths = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        assert docs.where("counts <> 1 OR kept_text <> 2 OR found <> 3 OR n_chars <> length(text)").count() == 0
        lengths.append(docs.count())
    assert lengths == [15, 15, 13, 13]  # too short; no row; a copy and a repeated row; no row
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[1].split() == prose(1).split() + prose(-2).split()
    assert texts[16].split() == prose(50).split() + prose(51).split()


def test_null_and_empty_texts_pass_through_the_later_stages(spark, folder):
    docs = documents(spark, [(1, None), (2, ""), (2, "")])
    for stage, left in ((corpus_pipeline.drop_template_lines, 3), (corpus_pipeline.keep_one_of_similar, 2),
                        (corpus_pipeline.remove_benchmark_passages, 3), (corpus_pipeline.encode, 3)):
        assert stage(spark, docs, folder).count() == left
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.reject_low_quality(spark, docs, folder).count() == 0


def test_run_gives_the_ids_of_what_is_left(spark, folder):
    import base64
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pairs = (line.split() for line in ranks.splitlines())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
    found = {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, folder).where(F.col("n_tokens") > 0).collect()}
    assert len(found) == 13 and library.decode(found[2]).split() == prose(2).split() + prose(-3).split()
    assert found[2] == library.encode_ordinary(library.decode(found[2]))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_hand_texts_to_python_in_small_parts(spark, folder, name, stage):
    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, documents(spark, [(1, prose(1))]), folder)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    assert texts.select(F.max(together("text"))).first()[0] < 5_000_000
