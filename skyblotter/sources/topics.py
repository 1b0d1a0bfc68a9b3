"""Message topics: publishing report messages and reading them back.

Without a broker the topic is a folder of Parquet files with the topic's columns
(``seq``, ``arrival_ts``, ``msg_partition``, ``msg_offset``, ``msg_key``, ``value``); the
stream jobs read such folders with the file source. With the Kafka connector on the
classpath, ``publish_to_kafka`` writes the same unkeyed values to a real topic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.messages import WEATHER
from skyblotter.schemas import TOPIC_SCHEMA


def publish_messages(messages: DataFrame, folder: str, publish_id: str, id_col: str = "post_id") -> DataFrame:
    """Add (``id_col``, value) rows to a message folder, unkeyed.

    Each ``publish_id`` has a part of the folder of its own: publishing again under the same
    one replaces its messages, and those of others stay. Returns the published rows read back.
    """
    out = messages.select(
        F.col(id_col).alias("post_id"),
        F.col(id_col).cast("long").alias("seq"),
        F.current_timestamp().cast("timestamp_ntz").alias("arrival_ts"),
        F.lit(0).alias("msg_partition"),
        F.col(id_col).cast("long").alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        "value",
    )
    own = f"{folder}/publish_id={publish_id}"
    out.write.mode("overwrite").parquet(own)
    stored = messages.sparkSession.read.parquet(own)
    return stored.select("post_id", "value")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write each message value to a Kafka topic, unkeyed (needs the Kafka connector)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_topic_stream(spark, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """A topic folder (or glob) as a streaming DataFrame with the topic schema."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark, servers: str, topic: str, kind: str) -> DataFrame:
    """A Kafka topic as a streaming DataFrame with the topic columns (needs the connector).

    ``seq`` orders the messages of both topics by time, weather first, then partition and
    offset. It is unique for up to 256 partitions, each with 8192 messages a millisecond.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .load()
    )
    return raw.select(
        (((F.unix_millis("timestamp") * 2 + int(kind != WEATHER)) * 256 + F.col("partition")) * 8192
         + F.col("offset") % 8192).alias("seq"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
