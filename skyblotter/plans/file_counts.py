"""Monthly counts of the batch layer, kept for groups of input files and added up.

When files arrive, only these are read. Files that were counted together form a group. If one
of them has changed or gone, the others of its group are counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.operators.enrich import counts_with_weather
from skyblotter.operators.ingest import clean_incidents
from skyblotter.operators.summary import monthly_condition_counts
from skyblotter.plans.inputs import Inputs
from skyblotter.schemas import COUNTERS, MONTHLY_SCHEMA, RAW_INCIDENT_SCHEMA
from skyblotter.session import job_root
from skyblotter.sources.tables import read_or_empty


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``version`` of a table's files. They are listed, not read."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", F.xxhash64("path", "modificationTime", "length").alias("version"))


def _digest(files: DataFrame) -> str:
    row = files.agg(F.count("*"), F.sum(F.col("version").cast("decimal(38,0)"))).first()
    return f"{row[0]}_{row[1]}"


class FileCounts:
    """Stored monthly counts of one input folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.inputs = spark, Inputs(spark, source_dir)
        self.files = listed_files(spark, self.inputs.path("crime_raw"))
        dimensions = reduce(DataFrame.union, [listed_files(spark, self.inputs.path(t)) for t in ("stations", "weather_summary")])
        self.root = f"{job_root(spark, 'monthly_counts', source_dir)}/{_digest(dimensions)}"

    def version(self) -> str:
        """Changes with every input file."""
        return f"{self.root.rsplit('/', 1)[1]}/{_digest(self.files)}"

    def _stored(self, table: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{table}", f"{schema}, files string")

    def _groups(self) -> DataFrame:
        """Counted files whose whole group is still there: ``files`` (the group) and ``version``."""
        counted = self._stored("counted", "version long")
        gone = counted.join(self.files, "version", "left_anti").select("files")
        return counted.join(gone, "files", "left_anti")

    def read(self) -> DataFrame:
        """Counts per year and month over all files, after counting those that are new."""
        new = self.files.join(self._groups(), "version", "left_anti")
        paths = [r.path for r in new.select("path").collect()]
        if paths:
            group = f"files={_digest(new)}"
            raw = self.spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(*paths)
            joined = counts_with_weather(clean_incidents(raw), self.inputs.stations(), self.inputs.weather_summary())
            monthly_condition_counts(joined).write.mode("overwrite").parquet(f"{self.root}/counts/{group}")
            new.select("version").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/counted/{group}")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MONTHLY_SCHEMA)
        counts = self._stored("counts", fields).join(self._groups().select("files").distinct(), "files", "left_semi")
        return counts.groupBy("years", "months").agg(*[F.sum(c).alias(c) for c in COUNTERS])
