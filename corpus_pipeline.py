"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes the documents that the one before kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.contamination import benchmark_matches
from skyblotter.llm.language import MIN_SCORE, fit_languages, identify_languages
from skyblotter.llm.neardup import near_duplicates
from skyblotter.llm.packing import pack, token_pieces
from skyblotter.llm.repeats import shared_passages_removed
from skyblotter.llm.tokens import tokenizer_file
from skyblotter.session import checkpointed, storage_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear.

    Languages are learned from the documents that have ``lang``. If there are none with text,
    no language can be told, and every document that has a letter stays.
    """
    net = fit_languages(docs)
    if net is None:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, net).where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_SCORE))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that loses all its words goes."""
    kept = shared_passages_removed(docs).where("n_removed = 0 or n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias("text"))
    rest = docs.drop("text", "n_chars").join(kept, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack(checkpointed(token_pieces(docs, tokenizer_file())))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("shared passages", remove_shared_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    root = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
