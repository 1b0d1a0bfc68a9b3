"""Cut a corpus into contiguous shards of nearly equal size in bytes.

Rows are put in a global order, each partition's total is turned into the number of bytes
before it, and a row's shard follows from the bytes before the row. Equal texts stand next
to each other in that order, so copies share a shard unless they fill a good part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyblotter.session import checkpointed

SHARDS = 8
TOLERANCE = 0.01


def balanced_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Shard and slot of every document, from columns ``doc_id`` and ``text``.

    A document's size is its text's UTF-8 bytes plus one; a null text counts as empty. No shard
    differs from an equal part of the corpus by more than ``tolerance`` of it and one document.
    Within that, equal texts stay together: a group of them that a cut would divide goes to the
    earlier shard as a whole, unless it is larger than the tolerance. With a tolerance of 0,
    all cuts are exact. Slots count from 0 without gaps. An empty input gives no rows. ``shards`` times the corpus's bytes must stay below 2**63.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.where("doc_id is not null").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    ordered = checkpointed(
        sized.repartitionByRange("content", "doc_id").withColumn("part", F.spark_partition_id())
    )
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every, earlier = Window.partitionBy(F.lit(0)), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(  # one row for each partition
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(every).alias("corpus_bytes"),
    )
    upto = Window.partitionBy("part").orderBy("content", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        ordered.withColumn("own_bytes", F.sum("size").over(upto) - F.col("size"))
        .withColumn("own_rows", F.count("*").over(upto) - 1)
        .join(F.broadcast(bases), "part")
        .withColumn("row", F.col("rows_before") + F.col("own_rows"))
        .withColumn("shard", F.expr(f"int((bytes_before + own_bytes) * {int(shards)} div corpus_bytes)"))
    )
    divided = (  # at most one group for each cut
        cut.groupBy("content")
        .agg(F.min("shard").alias("first"), F.max("shard").alias("last"), F.sum("size").alias("group_bytes"),
             F.max("corpus_bytes").alias("all_bytes"))
        .where((F.col("first") < F.col("last"))
               & (F.col("group_bytes") * shards <= F.col("all_bytes") * F.lit(tolerance)))
        .select("content", "first")
    )
    placed = cut.join(F.broadcast(divided), "content", "left").withColumn("shard", F.coalesce("first", "shard"))
    begins = placed.groupBy("shard").agg(F.min("row").alias("begin"))  # one row for each shard
    return placed.join(F.broadcast(begins), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("begin")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents, nearly equal in bytes."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
