"""Finds license notices in documents, as whole phrases and as blocks close to a template.

A block is a line of text, or a paragraph of several lines, as notices are often wrapped;
paragraphs end at a line without words. A block matches a template when it holds at least a given share of the
template's distinct words. This is an exact set-similarity join: words are ordered from
rare to frequent over the whole corpus, and a block that holds enough of a template must
hold one of the template's rarest words, so blocks and templates meet on those alone.
Blocks with too few words, or too few left after the first shared one, are dropped before
the words are compared.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Phrases that name a license wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices as they stand in files and on pages.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
]


def count_words(text):
    """Words of a text; splitting it is several times faster than matching each word."""
    return F.size(F.array_remove(F.split(text, OTHER + "+"), "")).cast("long")


def matching_blocks(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                    containment: float = 0.9, text: str = "text") -> DataFrame:
    """One row for each block of a text and each template it matches: the columns of `texts`
    other than the text, `label` and `share`, the part of the template's words in the block.
    """
    spark = texts.sparkSession
    known = spark.createDataFrame([(i, label, body) for i, (label, body) in enumerate(templates)],
                                  "_template int, label string, body string")

    def words(column):
        return F.array_distinct(F.filter(F.split(F.lower(column), OTHER + "+"), lambda w: w != ""))

    vocabulary = sorted({w for row in known.select(words(F.col("body"))).collect() for w in row[0]})
    # How many texts hold each word of the templates: as many rows as these have words.
    every = F.array(*map(F.lit, vocabulary))
    counts = dict(texts.select(F.explode(F.array_intersect(every, F.split(
        F.lower(text), OTHER + "+"))).alias("word")).groupBy("word").count().collect())
    by_rarity = F.array(*map(F.lit, sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))))

    needed = F.ceil(F.size("_words") * F.lit(containment) - 1e-9)
    wanted = (known.select("_template", "label", F.array_intersect(by_rarity, words(F.col("body"))
                                                                 ).alias("_words"))
              .withColumn("_needed", needed)
              .select("*", F.posexplode(F.slice("_words", F.lit(1), (
                  F.size("_words") - F.col("_needed") + 1).cast("int"))).alias("_at", "_word")))
    rare = [row[0] for row in wanted.select("_word").distinct().collect()]
    fewest = math.ceil(min(row[0] for row in wanted.select("_needed").collect()))

    def may_match(column):
        return reduce(or_, (F.contains(column, F.lit(word)) for word in rare))

    lines = F.split(F.lower(text), "\n")
    wrapped = F.filter(F.split(F.lower(text), rf"\n{OTHER}*\n"), lambda block: F.contains(block, F.lit("\n")))
    blocks = (texts.where(may_match(F.lower(text)))
              .withColumn("_block", F.explode(F.concat(lines, wrapped))).drop(text)
              .where(may_match(F.col("_block")))
              .withColumn("_held", F.array_intersect(by_rarity, F.split("_block", OTHER + "+")))
              .where(F.size("_held") >= fewest))
    met = (blocks.select("*", F.posexplode("_held").alias("_held_at", "_word"))
           .join(wanted, "_word")
           .where((F.size("_held") >= F.col("_needed"))
                  & (F.element_at("_words", F.col("_at") + 1) == F.element_at(
                      F.array_intersect("_words", "_held"), 1))  # once, at the first shared word
                  & (F.size("_held") - F.col("_held_at") >= F.col("_needed"))))
    share = F.size(F.array_intersect("_words", "_held")) / F.size("_words")
    return (met.withColumn("share", share)
            .where(F.col("share") * F.size("_words") >= F.col("_needed"))
            .drop("_word", "_template", "_words", "_needed", "_at", "_held", "_held_at", "_block"))


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = 0.9) -> DataFrame:
    """One row per row of `df`: the key; n_words; n_base, first_word and last_word (how often
    the phrases of PHRASES stand in the text, and the words at which the first and the last
    of them start, from 0); base_labels; labels, those of matching blocks too; and score,
    the best share of a template found in a block, 1 for a whole phrase.

    ASCII case is ignored. Null texts have no words. Labels are distinct, sorted and joined
    by commas. Rows with the same key and text get the same result each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key).alias("_key"), body.alias("_text"))
    spelled = {phrase: rf"(?<!{WORD}){(OTHER + '+').join(phrase.split())}(?!{WORD})" for phrase in PHRASES}
    either = "|".join(spelled.values())
    # Most texts lack the last words of all phrases; a plain search tells faster.
    last_words = reduce(or_, (F.contains(F.lower("_text"), F.lit(word))
                              for word in sorted({phrase.split()[-1] for phrase in PHRASES})))
    marked = rows.withColumn("_named", F.when(
        last_words, F.col("_text").rlike(f"(?i){either}")).otherwise(False))

    def if_named(value, other):
        return F.when(F.col("_named"), value).otherwise(other)

    def words_before(upto: str):
        before = F.regexp_extract("_text", f"(?is)^({upto})(?:{either})", 1)
        return if_named(count_words(before), F.lit(None))

    times = {p: F.regexp_count("_text", F.lit(f"(?i){r}")).cast("long") for p, r in spelled.items()}
    base = marked.select(
        F.col("_key"), F.xxhash64("_text").alias("_hash"),
        count_words("_text").alias("n_words"),
        if_named(sum(times.values(), F.lit(0).cast("long")), F.lit(0).cast("long")).alias("n_base"),
        words_before(".*?").alias("first_word"), words_before(".*").alias("last_word"),
        if_named(F.array_compact(F.array(*(F.when(n > 0, F.lit(PHRASES[p])) for p, n in times.items()))),
                 F.array().cast("array<string>")).alias("_base"))
    blocks = matching_blocks(rows.withColumn("_hash", F.xxhash64("_text")), templates, containment, "_text")
    found = blocks.groupBy(F.col("_key").alias("_found_key"), F.col("_hash").alias("_found_hash")).agg(
        F.collect_set("label").alias("_labels"), F.max("share").alias("_share"))
    joined = base.join(found, F.col("_key").eqNullSafe(F.col("_found_key"))
                       & (F.col("_hash") == F.col("_found_hash")), "left")

    def joined_up(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return joined.select(
        F.col("_key").alias(key), "n_words", "n_base", "first_word", "last_word",
        joined_up(F.col("_base")).alias("base_labels"),
        joined_up(F.concat("_base", F.coalesce("_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
