"""Quality rules for running text, applied as a cascade that stops at the first rejection.

Whether a document passes does not depend on the order of the rules, but the time does. So
each rule is timed on a small sample, where its share of rejections is counted too, and the
rules that reject most for their cost come first.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import let, spaced_words

WINDOW = 8
SAMPLE_ROWS = 512
SAMPLE_CHARS = 20_000


def given_text() -> Column:
    """The text, with null as an empty one."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_chars(text: Column) -> Column:
    """Characters in words, which is all that isn't white space."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long")


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words inside windows of ``size`` words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(
            p, lambda x, i: (x.h == F.get(p, i - 1).h) | (x.h == F.get(p, i + 1).h)))
        starts = F.sort_array(F.transform(F.filter(twice, lambda x: x.isNotNull()), lambda x: x.i))
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            starts, nothing,
            lambda seen, at: F.struct((at + size).alias("end"), (seen.n + F.least(F.lit(size), at + size - seen.end)).alias("n")),
            lambda seen: seen.n,
        )

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - size + 1), lambda i: F.xxhash64(F.slice(h, i, size))))
    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))
    )


def stuttered_words(words: Column) -> Column:
    """Words that equal the word before them."""
    return F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))


def mostly_repeated_lines(text: Column) -> Column:
    """Three repeated lines or more, and more than 30 % of all lines."""
    return let(repeated_lines(text), lambda n: (n >= 3) & (10 * n > 3 * F.size(F.split(text, "\n"))))


# What rejects a document. Each rule reads the text and its words alone.
RULES = {
    "few words": lambda text, words: F.size(words) < 20,
    "repeats itself": lambda text, words: 100 * repeated_words(words) > 30 * F.size(words),
    "repeats lines": lambda text, words: mostly_repeated_lines(text),
    "stutters": lambda text, words: 10 * stuttered_words(words) > 3 * F.size(words),
    "symbols": lambda text, words: 10 * symbols(text) > 3 * F.size(words),
    "shouting": lambda text, words: 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}")),
    "odd word length": lambda text, words: ~(word_chars(text) / F.greatest(F.size(words), F.lit(1))).between(2, 20),
}


def rule_order(docs: DataFrame) -> list[str]:
    """Names of the rules, those first that reject most for their cost on a sample.

    The sample is what the first partitions give, ``SAMPLE_ROWS`` texts of at most
    ``SAMPLE_CHARS`` characters. It decides the order alone, never a verdict.
    """
    rows = docs.select("text").where(F.length("text") <= SAMPLE_CHARS).take(SAMPLE_ROWS)
    if not rows:
        return list(RULES)
    sample = docs.sparkSession.createDataFrame(rows, "text string").withColumn("words", spaced_words(F.col("text")))

    def rejected(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(rule.cast("int"))).first()[0]
        return share, time.perf_counter() - began

    base = min(rejected(F.size("words") < 0)[1] for _ in range(2))
    gain = {}
    for name, rule in RULES.items():
        share, seconds = rejected(rule(given_text(), F.col("words")))
        gain[name] = share / max(seconds - base, 1e-3)
    return sorted(RULES, key=gain.get, reverse=True)


def passes_rules(order: list[str]) -> Column:
    """Whether a row with ``text`` and its ``words`` passes all rules, tried in this order."""
    steps = [(RULES[name](given_text(), F.col("words")), F.lit(False)) for name in order]
    return reduce(lambda case, step: case.when(*step), steps[1:], F.when(*steps[0])).otherwise(True)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``kept`` for every document. A null text has no words and is rejected."""
    order = rule_order(docs)
    words = docs.where("doc_id is not null").select("doc_id", "text", spaced_words(given_text()).alias("words"))
    return words.select("doc_id", passes_rules(order).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's text, and the verdict of the quality rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is not null").select("doc_id", "text")
    order = [name for name in rule_order(docs) if name not in ("few words", "repeats itself")]
    counts = docs.withColumn("words", spaced_words(given_text())).select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        word_chars(given_text()).alias("word_chars"),
        symbols(given_text()).alias("n_symbols"),
        repeated_lines(given_text()).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(passes_rules(order)).alias("kept"),
    )
