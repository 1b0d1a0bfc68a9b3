"""Monthly counters as readers get them: a stored base and what live batches added since.

Every base is written to a folder of its own. Then a manifest gets one more row, which names the
base and the last live batch in it. The row appears at once, so a reader sees either the old
base with all batches since, or the new one with fewer. No counter is lost or read twice,
also when batches arrive in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyblotter.functions.dates import month_key
from skyblotter.operators.summary import merge_counters
from skyblotter.schemas import COUNTERS, SERVING_SCHEMA
from skyblotter.sources.tables import read_or_empty
from skyblotter.streaming.live import LiveLayer

MANIFEST = "version long, through_batch long, path string, source string"


class ServedCounters:
    """The served counters of a live layer, by ``yearsmonth`` (unpadded, '20011' is January 2001)."""

    def __init__(self, layer: LiveLayer):
        self.layer, self.spark = layer, layer.spark
        self.root = layer.tables.served

    def current(self) -> Row | None:
        """The newest row of the manifest, or None before the first base."""
        rows = read_or_empty(self.spark, f"{self.root}/manifest", MANIFEST)
        newest = rows.agg(F.max(F.struct(*rows.columns)).alias("newest")).first()
        return newest["newest"]

    def _name(self, counters: DataFrame, through: int, source: str) -> None:
        path = f"{self.root}/base-{uuid.uuid4().hex}"
        counters.select("yearsmonth", *COUNTERS).coalesce(1).write.parquet(path)
        now = self.current()
        row = (now.version + 1 if now else 0, through, path, source)
        self.spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def _live(self, after: int, through: int | None = None) -> DataFrame:
        live = self.layer.counters(after, through)
        return live.select(month_key("years", "months").alias("yearsmonth"), *COUNTERS)

    def replace(self, counters: DataFrame, source: str) -> None:
        """Serve these counters plus everything live; ``source`` tells what they were made from."""
        through = self.layer.last_batch()
        self._name(merge_counters(counters, self._live(-1, through), ["yearsmonth"]), through, source)

    def compact(self) -> Row:
        """Add the live batches that are complete by now to the base; gives its row of the manifest."""
        now, through = self.current(), self.layer.last_batch()
        if through > now.through_batch:
            self._name(merge_counters(self._base(now), self._live(now.through_batch, through), ["yearsmonth"]), through, now.source)
        return self.current()

    def _base(self, row: Row) -> DataFrame:
        return self.spark.read.schema(SERVING_SCHEMA).parquet(row.path)

    def read(self) -> DataFrame:
        """Every served month, or those that a filter on ``yearsmonth`` leaves."""
        now = self.current()
        return merge_counters(self._base(now), self._live(now.through_batch), ["yearsmonth"])
