"""Ready-to-run corpus queries over a folder with the tables documents, benchmark, labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from playlytics.llm import (byte_bpe, decontamination, jaccard_join, licenses, line_templates, packing,
                            paragraphs, passages, quality_rules, sharding, substrings, token_counts)
from playlytics.llm.tables import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(docs, table(spark, folder, "benchmark"))
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "found.n_words", hits.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes found elsewhere too."""
    cut = substrings.without_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is kept, the counts behind it and the rules it breaks."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    counted = stored(quality_rules.with_text_counts(docs).drop("text"), "text-counts")
    judged = quality_rules.judge(counted, table(spark, folder, "labels"))
    failed = quality_rules.base_failed()
    return judged.select(
        "doc_id", *(f"counts.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def find_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat across documents, alike or word for word inside longer ones, and
    which of them would be removed. Parts of paragraphs have a first word in the text instead of
    a paragraph's number."""
    docs = table(spark, folder, "documents")
    parts = passages.repeated_passages(docs)
    return paragraphs.repeated_paragraphs(docs).unionByName(parts, allowMissingColumns=True)


def drop_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines whose template recurs across documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    kept = F.size(F.split(F.coalesce("kept_text", F.lit("")), "\n"))
    return line_templates.drop_recurring_lines(docs).select(
        "doc_id", lines.alias("n_lines"),
        F.when(F.col("text") == F.col("kept_text"), 0).otherwise(
            F.when(F.col("kept_text") == "", lines).otherwise(lines - kept)).alias("n_dropped"),
        F.col("kept_text").alias("text"))


def encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document with digests of its token ids and of what they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.with_round_trip(docs, tokenizer("byte_bpe_50k.tiktoken")).select("doc_id", "encoded.*")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, for 16 shards of nearly equal bytes."""
    sharded = sharding.shard_by_bytes(table(spark, folder, "documents"), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of a document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
