"""Find licence statements by an exact set-similarity join of templates with text blocks.

A text block is any stretch of as many words as a template has, with some room for
insertions. A block matches if it contains enough of the template's distinct words, in any
order. The join never compares all pairs: words are ordered by how many documents have
them, and a matching block must contain one of a template's few rarest words (prefix
filter). Blocks around such a word are tried only if all of them together have enough of
the template's words (position filter).
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters, digits and everything outside ASCII, after A-Z became a-z.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count only as consecutive words.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Usual wordings of licence statements, found when most of their words occur together.
STATEMENTS = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "to the extent possible under law the author has waived all copyright and related rights to this work",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

CONTAINMENT = 0.9
ROOM = 2
TEMPLATE = ("label string, phrase boolean, text array<string>, distinct_words array<string>, need int, "
            "word string, place int")


def plain_words(text: Column) -> Column:
    """Words of a text in lower case; null has none.

    Only two characters outside ASCII have an ASCII letter in their lower case, the Kelvin
    sign and the dotted capital I. They are replaced first and so never match ``k`` or ``i``.
    """
    text = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")),
                     F.lit("İ"), F.lit("ı"))
    return F.regexp_extract_all(F.lower(text), F.lit(PLAIN_WORD), F.lit(0))


def _prefixes(words: DataFrame, templates: dict[str, str], phrases: set[str], containment: float) -> list[tuple]:
    """A row for each template and each word of its prefix, by document frequency over all texts."""
    split = {label: re.findall(r"[a-z0-9]+", text) for label, text in templates.items()}
    vocabulary = sorted({w for text in split.values() for w in text})
    there = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    frequency = {r["word"]: r["n"] for r in there.groupBy("word").agg(F.count("*").alias("n")).collect()}
    rows = []
    for label, text in split.items():
        distinct = sorted(set(text), key=lambda w: (frequency.get(w, 0), w))
        need = len(distinct) if label in phrases else ceil(containment * len(distinct))
        for word in distinct[: len(distinct) - need + 1]:
            places = [i for i, w in enumerate(text) if w == word] if label in phrases else [0]
            rows += [(label, label in phrases, text, distinct, need, word, i) for i in places]
    return rows


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) have text blocks that match a phrase or a statement.

    Returns ``doc_id`` and ``n_words`` with ``label``, ``phrase`` (whether it is one),
    ``start`` (number of the block's first word, from 0) and ``share`` (of the template's
    distinct words that the block has). All places of a phrase are given. For a statement, each
    of its rarest words in the text gives the best of the blocks around it, the first of equals.
    Matches of rows with one ``doc_id`` add up. A document without a match gives one row with
    nulls there. Templates are written in a-z and 0-9; a phrase uses a word once.
    """
    words = docs.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("words"))
    index = _prefixes(words, phrases | statements, set(phrases), containment)
    templates = docs.sparkSession.createDataFrame(index, TEMPLATE)
    reach = max((len(row[2]) for row in index), default=0) + 2 * ROOM - 1
    rare = sorted({row[5] for row in index})
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    around = F.transform(hits, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"),
        F.greatest(i - reach, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))
    probes = words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(around).alias("hit"))
    here = F.col("hit.at") - F.col("hit.from")
    place = here - F.col("place")  # where the phrase would start
    exact = (place >= 0) & (F.slice("hit.near", F.greatest(place, F.lit(0)) + 1, F.size("text")) == F.col("text"))
    length = F.size("text") + 2 * ROOM
    first = F.greatest(here - length + 1, F.lit(0))  # of the blocks that contain the rare word

    def shared(block: Column) -> Column:
        return F.size(F.array_intersect("distinct_words", block))

    blocks = F.transform(F.sequence(first, here), lambda i: F.struct(
        shared(F.slice("hit.near", i + 1, length)).alias("shared"), (-i).alias("before")))
    enough = shared(F.slice("hit.near", first + 1, here - first + length)) >= F.col("need")
    best = F.when(F.col("phrase"), F.when(exact, F.struct(F.size("distinct_words").alias("shared"), (-place).alias("before")))
                  ).when(enough, F.array_max(blocks))
    return (
        probes.join(F.broadcast(templates), F.col("hit.word") == templates["word"], "left")  # fixed templates
        .withColumn("best", best)
        .withColumn("found", F.coalesce(F.col("best.shared") >= F.col("need"), F.lit(False)))
        .select("doc_id", "n_words",
                *[F.when(F.col("found"), c).alias(n) for n, c in (
                    ("label", F.col("label")), ("phrase", F.col("phrase")),
                    ("start", (F.col("hit.from") - F.col("best.before")).cast("long")),
                    ("share", F.col("best.shared") / F.size("distinct_words")))])
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the short phrases stand."""
    matches = license_matches(spark.read.parquet(f"{folder}/documents.parquet"))
    phrase = F.col("phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    return matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
