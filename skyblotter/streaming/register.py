"""Counts of distinct incidents, kept current as further incident files arrive.

Every micro-batch of files writes two small tables under one root, next to its checkpoint:

``lines/batch_id=N``    the latest line of each incident that the files changed
``changes/batch_id=N``  how many incidents each date has gained or lost; one file, written last

Earlier files are never read again. Of the stored lines, only those of incidents in the new files
are compared. A replayed batch overwrites its own folders, and a file read twice changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_parts, parse_export_date
from skyblotter.operators.register import line_version
from skyblotter.schemas import FLAGS, RAW_INCIDENT_FIELDS, RAW_INCIDENT_SCHEMA
from skyblotter.sources.tables import read_or_empty

VERSION = f"struct<updated:string,filled:int,{','.join(f'{c}:string' for c in RAW_INCIDENT_FIELDS)}>"


class IncidentRegister:
    """A stream of incident files that keeps the number of distinct incidents per date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        new = lines.where(~F.col("id").isin("", "ID")).groupBy("id").agg(F.max(line_version()).alias("line"))
        stored = read_or_empty(self.spark, f"{self.root}/lines", f"id string, line {VERSION}, batch_id long")
        known = stored.where(F.col("batch_id") < batch_id).join(new.select("id"), "id", "left_semi")
        known = known.groupBy("id").agg(F.max("line").alias("old"))
        later = new.join(known, "id", "left").where("old is null or line > old")
        own = f"batch_id={batch_id}"
        later.write.mode("overwrite").parquet(f"{self.root}/lines/{own}")
        later = self.spark.read.schema(f"id string, line {VERSION}, old {VERSION}").parquet(f"{self.root}/lines/{own}")
        moves = F.array(*[F.struct(parse_export_date(F.col(f"{side}.happeddate")).alias("date"), F.lit(n).cast("long").alias("n"))
                          for side, n in (("line", 1), ("old", -1))])
        changes = later.select(F.inline(moves)).where("date is not null").groupBy("date").agg(F.sum("n").alias("n")).where("n <> 0")
        changes.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/changes/{own}")

    def run_available(self, path: str, max_files_per_trigger: int = 1000) -> None:
        """Take in all files that have arrived, and stop."""
        files = self.spark.readStream.schema(RAW_INCIDENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        files.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    def incidents_by_date(self) -> DataFrame:
        changes = read_or_empty(self.spark, f"{self.root}/changes", "date date, n long")
        return changes.groupBy("date").agg(F.sum("n").alias("n")).where("n > 0")


def monthly_register_counters(by_date: DataFrame, weather: DataFrame) -> DataFrame:
    """Incidents per month (``date``, ``n``) in total and per condition, each once.

    A date has a condition if any of its ``weather`` rows has it, and is clear if none has any.
    """
    parts = [F.col(c).cast("int") for c in ("year", "month", "day")]
    days = weather.groupBy(date_from_parts(*parts).alias("date")).agg(*[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in FLAGS])
    days = days.withColumn("clear", ~F.greatest(*FLAGS))
    return by_date.join(days, "date").groupBy(F.year("date").alias("years"), F.month("date").alias("months")).agg(
        F.sum("n").alias("total_crime"), *[F.sum(F.when(F.col(f), F.col("n")).otherwise(0)).alias(f"{f}_total") for f in (*FLAGS, "clear")])
