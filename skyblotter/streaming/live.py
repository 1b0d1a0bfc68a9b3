"""The live layer as one Structured Streaming query over both message topics.

Incident and weather messages are read as two streams, tagged with their kind and unioned, so
a micro-batch puts both in arrival (``seq``) order. Each one runs in ``foreachBatch`` and
writes, under one root folder next to its checkpoint:

``intake/batch_id=N``      every message decoded (valid or not)
``quarantine/batch_id=N``  invalid messages with their raw value and reason
``held/batch_id=N``        messages that wait until the other topic has been read as far
``versions/batch_id=N``    valid weather reports that took effect in the batch
``latest/batch_id=N``      latest weather of the dates that changed
``outcomes/batch_id=N``    one status per incident message
``deltas/batch_id=N``      monthly counter increments of the batch
``done/batch_id=N``        written last: the batch is complete

Every output of batch N is written by overwriting its own folder, so a batch replayed after a
failure or restart rewrites the same files and nothing is counted twice. Readers leave out
batches that aren't complete. The checkpoint records which messages each batch consumed, so a
restart resumes where it stopped.

The stream's own batches have even numbers. What still waits when a run ends is released in a
batch with the odd number after the last one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyblotter.functions.messages import INCIDENT, WEATHER
from skyblotter.operators.live import (
    VERSION_COLUMNS, assign_weather, decode_topics, latest_weather, live_counters,
    weather_versions,
)
from skyblotter.operators.ordered import width_for
from skyblotter.schemas import COUNTERS, FLAGS, MONTHLY_SCHEMA, TOPIC_SCHEMA
from skyblotter.sources.tables import read_or_empty
from skyblotter.sources.topics import read_topic_stream

_BOOL = T.BooleanType()
VERSION_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("seq", T.LongType())]
    + [T.StructField(f, _BOOL) for f in FLAGS] + [T.StructField("clear", _BOOL)]
)
INTAKE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
     T.StructField("arrival_ts", T.TimestampNTZType()), T.StructField("value", T.StringType()),
     T.StructField("valid", _BOOL), T.StructField("reason", T.StringType()),
     T.StructField("event_date", T.DateType())]
    + [T.StructField(f, _BOOL) for f in FLAGS] + [T.StructField("clear", _BOOL)]
)
OUTCOME_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampNTZType()),
     T.StructField("status", T.StringType()), T.StructField("event_date", T.DateType()),
     T.StructField("weather_seq", T.LongType())]
    + [T.StructField(f, _BOOL) for f in FLAGS] + [T.StructField("clear", _BOOL)]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.StringType()),
])
DONE_SCHEMA = T.StructType([T.StructField("held", _BOOL)])
_BATCH = T.StructField("batch_id", T.LongType())

# Each so many batches, one writes the latest weather of all dates, not only of those that changed.
CYCLE = 64


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [_BATCH])


@dataclass
class LiveTables:
    """Folders of one live-layer deployment (checkpoint and outputs under one root)."""

    root: str

    def __getattr__(self, name):
        if name in ("checkpoint", "intake", "quarantine", "held", "versions", "latest", "outcomes", "deltas", "served",
                    "done"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


class LiveLayer:
    """Checkpointed stream job that keeps latest weather, outcomes and monthly deltas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = LiveTables(root)
        self._recent: dict[int, bool] | None = None  # what _state gives, kept while the stream runs

    # -- reading the two topics ---------------------------------------------------------
    def source(self, crime: str | DataFrame, weather: str | DataFrame, max_files_per_trigger: int = None) -> DataFrame:
        """Both topics, each given as a folder of message files or as a stream such as ``read_kafka_stream``'s."""
        def topic(messages, kind):
            if isinstance(messages, str):
                messages = read_topic_stream(self.spark, messages, max_files_per_trigger)
            return messages.withColumn("_kind", F.lit(kind))

        return topic(crime, INCIDENT).unionByName(topic(weather, WEATHER))

    # -- one micro-batch ---------------------------------------------------------------
    def _write(self, df: DataFrame, folder: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    def _read(self, folder: str, schema: T.StructType, *batch_ids: int) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/batch_id={n}" for n in batch_ids])

    def _finish(self, batch_id: int, held: bool = False) -> None:
        self._write(self.spark.range(1).select(F.lit(held).alias("held")), self.tables.done, batch_id)

    def _state(self, before: int = None) -> dict[int, bool]:
        """The complete batches that hold the latest weather, in order, and whether messages waited after each.

        A batch that is replayed asks for the state ``before`` it.
        """
        done = self._all(self.tables.done, DONE_SCHEMA)
        if before is not None:
            done = done.where(F.col("batch_id") < before)
        last = F.lit(done.agg(F.max("batch_id")).first()[0])
        rows = done.where(F.floor(F.col("batch_id") / CYCLE) == F.floor(last / CYCLE)).collect()
        return {r.batch_id: r.held for r in sorted(rows, key=lambda r: r.batch_id)}

    def seed(self, weather: DataFrame) -> None:
        """Start a new deployment with stored weather, given like ``latest``, with a ``seq`` below any message's."""
        self._write(weather.select(*VERSION_COLUMNS), self.tables.latest, -1)
        self._finish(-1)

    def process_batch(self, batch: DataFrame, batch_id: int, in_step: bool = False) -> None:
        """Write what a micro-batch of the stream brings; ``in_step`` holds back the topic that is ahead."""
        raw = TOPIC_SCHEMA.fieldNames()
        crime, weather = (batch.where(F.col("_kind") == kind).select(*raw) for kind in (INCIDENT, WEATHER))
        self._write(decode_topics(crime, weather), self.tables.intake, 2 * batch_id)
        intake = self._read(self.tables.intake, INTAKE_SCHEMA, 2 * batch_id)
        self._write(intake.where(~F.col("valid")).select("seq", "kind", "reason", "value"), self.tables.quarantine, 2 * batch_id)
        self._advance(intake, 2 * batch_id, in_step)

    def _advance(self, messages: DataFrame, batch_id: int, in_step: bool) -> None:
        """Put decoded messages, and those that waited, into effect as far as both topics have been read."""
        if self._recent is None:
            self._recent = self._state(batch_id)
        t, before = self.tables, self._recent
        last = max(before, default=None)
        messages = messages.withColumn("_new", F.lit(True))
        if before.get(last):
            messages = messages.unionByName(self._read(t.held, INTAKE_SCHEMA, last).withColumn("_new", F.lit(False)))
        read = messages.groupBy("kind").agg(
            F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("*").alias("n"),
            F.max(F.when(F.col("_new"), F.col("seq"))).alias("until")).collect()
        # A topic that brings messages may have more; one that brings nothing has been read to its end.
        until = min((r.until for r in read if r.until is not None), default=None)
        held = in_step and until is not None and max(r.high for r in read) > until
        if held:
            self._write(messages.where(F.col("seq") > until), t.held, batch_id)
            messages = messages.where(F.col("seq") <= until)

        self._write(weather_versions(messages), t.versions, batch_id)
        fresh = self._read(t.versions, VERSION_SCHEMA, batch_id)
        known = latest_weather(self._read(t.latest, VERSION_SCHEMA, *before))
        new_cycle = last is None or last // CYCLE != batch_id // CYCLE
        self._write(latest_weather(known.unionByName(fresh) if new_cycle else fresh), t.latest, batch_id)

        incidents = messages.where(F.col("kind") == INCIDENT)
        width = width_for(min((r.low for r in read), default=0), max((r.high for r in read), default=0), sum(r.n for r in read))
        self._write(assign_weather(incidents, known.unionByName(fresh), width), t.outcomes, batch_id)
        self._write(live_counters(self._read(t.outcomes, OUTCOME_SCHEMA, batch_id)), t.deltas, batch_id)
        self._finish(batch_id, held)
        self._recent = ({} if new_cycle else before) | {batch_id: held}

    # -- running -----------------------------------------------------------------------
    def start(self, crime: str | DataFrame, weather: str | DataFrame, available_now: bool = True,
              processing_time: str = "2 seconds", max_files_per_trigger: int = None, in_step: bool = None):
        """Start the stream over both topics, given like ``source``'s.

        With a limit on what a batch reads, one topic may get ahead of the other. Its messages
        then wait (``in_step``), so that outcomes don't depend on how fast each topic is read.
        Set ``in_step`` for streams that bring a limit of their own.
        """
        in_step = bool(max_files_per_trigger) if in_step is None else in_step
        self._recent = None
        writer = (
            self.source(crime, weather, max_files_per_trigger)
            .writeStream.foreachBatch(lambda batch, batch_id: self.process_batch(batch, batch_id, in_step))
            .option("checkpointLocation", self.tables.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, crime: str | DataFrame, weather: str | DataFrame, max_files_per_trigger: int = None,
                      in_step: bool = None) -> None:
        """Process everything available now and stop (resuming from the checkpoint)."""
        self.start(crime, weather, True, max_files_per_trigger=max_files_per_trigger, in_step=in_step).awaitTermination()
        self.release()

    def release(self) -> None:
        """After the stream has stopped, put messages into effect that still wait for the other topic."""
        self._recent = self._state()
        last = max(self._recent, default=-1)
        if self._recent.get(last):
            self._advance(self._read(self.tables.intake, INTAKE_SCHEMA), last + 1, False)

    # -- results -----------------------------------------------------------------------
    def _all(self, folder: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, folder, _with_batch(schema))

    def _complete(self, folder: str, schema: T.StructType) -> DataFrame:
        return self._all(folder, schema).join(self._all(self.tables.done, DONE_SCHEMA), "batch_id", "left_semi").select(
            *schema.fieldNames(), "batch_id")

    def intake(self) -> DataFrame:
        return self._complete(self.tables.intake, INTAKE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._complete(self.tables.quarantine, QUARANTINE_SCHEMA)

    def versions(self) -> DataFrame:
        return self._complete(self.tables.versions, VERSION_SCHEMA)

    def outcomes(self) -> DataFrame:
        return self._complete(self.tables.outcomes, OUTCOME_SCHEMA)

    def deltas(self) -> DataFrame:
        return self._complete(self.tables.deltas, MONTHLY_SCHEMA)

    def last_batch(self) -> int:
        """Largest number of a complete batch (-1 when no message was processed)."""
        last = self._all(self.tables.done, DONE_SCHEMA).agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def latest(self) -> DataFrame:
        """Latest weather per date after the last complete batch."""
        return latest_weather(self._read(self.tables.latest, VERSION_SCHEMA, *self._state()))

    def counters(self, after_batch: int = -1, through_batch: int = None) -> DataFrame:
        """Live monthly counters summed over complete batches after one and through another."""
        through = self.last_batch() if through_batch is None else through_batch
        d = self.deltas().where((F.col("batch_id") > after_batch) & (F.col("batch_id") <= through))
        return d.groupBy("years", "months").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])
