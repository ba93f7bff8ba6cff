"""Turns a table of documents into token ids for training, stage by stage.

Each stage takes (spark, docs, folder), where `folder` holds the tables benchmark and
labels, and returns a table that the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.llm import byte_bpe, decontamination, jaccard_join, line_templates, quality_rules
from playlytics.llm.queries import table, tokenizer
from playlytics.llm.tables import stored
from playlytics.session import hand_on_in_parts


def apart(docs: DataFrame, *own: str) -> DataFrame:
    """The columns `own`, and the documents' others put away in one, so that no column that an
    operator adds can replace one of theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def together(docs: DataFrame, columns: list[str], text: str | F.Column = "text") -> DataFrame:
    """The documents' own columns again, with another text and its length."""
    body = F.col(text) if isinstance(text, str) else text
    own = {"text": body, "n_chars": F.length(body).cast("long")} if str(text) != "text" else {}

    def column(name: str) -> F.Column:
        found = own.get(name, F.col(name) if name in ("doc_id", "lang", "text") and name in docs.columns
                        else F.col("_others")[name])
        return found.alias(name)

    return docs.select(*map(column, columns))


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that pass the base checks and break none of the learnt rules.

    Null and empty texts are too short and go. Repeated rows are judged alike.
    """
    hand_on_in_parts(spark)
    counted = quality_rules.with_text_counts(apart(docs, "doc_id", "lang", "text"))
    judged = quality_rules.judge(counted, table(spark, folder, "labels"))
    return together(judged.where(~quality_rules.base_failed() & (F.size("broken_rules") == 0)), docs.columns)


def drop_template_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines whose template recurs across documents. Every row stays; null texts stay
    null, and repeated rows get the same text."""
    hand_on_in_parts(spark)
    kept = line_templates.drop_recurring_lines(apart(docs, "doc_id", "text"))
    return together(kept, docs.columns, "kept_text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each class of similar ones, and all without words.

    Of rows with the same doc_id and text one stays. Rows without a doc_id can't be told
    apart, so all of them stay.
    """
    hand_on_in_parts(spark)
    named = docs.where(F.col("doc_id").isNotNull())
    first = jaccard_join.similar_documents(named).where("component_id = doc_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts. Every row stays; null texts stay null."""
    hand_on_in_parts(spark)
    found = decontamination.with_contamination(apart(docs, "doc_id", "text"), table(spark, folder, "benchmark"))
    cut = F.when(F.size("found.spans") > 0, decontamination.remove_spans("text", "found.spans"))
    return together(found.withColumn("cut", cut.otherwise(F.col("text"))), docs.columns, "cut")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row's text; a null or empty text has none."""
    hand_on_in_parts(spark)
    encoded = byte_bpe.encode_texts(docs, tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", "lang", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", reject_low_quality),
    ("line templates", drop_template_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", remove_benchmark_passages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
