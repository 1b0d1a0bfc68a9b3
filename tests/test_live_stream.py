"""Stream behaviour: split into many micro-batches, stopped and restarted, the live layer
gives the same state as one pass; nothing is lost or counted twice."""

import os
import tempfile

from pyspark.sql import functions as F

from skyblotter.plans import live_jobs as LJ
from skyblotter.schemas import TOPIC_SCHEMA
from skyblotter.sources.topics import read_topic_stream
from skyblotter.streaming.live import LiveLayer
from tests.conftest import data_dir


def _split(spark, path, folder, bounds):
    """Write a topic as one file per seq range, in seq order."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    parts = len(bounds) + 1
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i:03d}")


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_many_batches_and_restart_match_single_pass(spark):
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="live-split-")
    # Cut both topics at the same seq boundaries so that batches arrive in seq order.
    crime_path = os.path.join(src, "crime_topic.parquet")
    weather_path = os.path.join(src, "weather_topic.parquet")
    seqs = spark.read.parquet(crime_path).select("seq").union(spark.read.parquet(weather_path).select("seq"))
    bounds = seqs.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    _split(spark, crime_path, f"{work}/crime", bounds)
    _split(spark, weather_path, f"{work}/weather", bounds)
    crime_glob, weather_glob = f"{work}/crime/*/*.parquet", f"{work}/weather/*/*.parquet"

    layer = LiveLayer(spark, f"{work}/live")
    # First run: stop after part of the input, by exposing only two files per topic.
    first = LiveLayer(spark, f"{work}/live")
    first.run_available(f"{work}/crime/part_00[01]/*.parquet", f"{work}/weather/part_00[01]/*.parquet",
                        max_files_per_trigger=1)
    # Restart over the full input from the same checkpoint, two files per trigger.
    layer.run_available(crime_glob, weather_glob, max_files_per_trigger=2)
    assert layer.last_batch() >= 2

    reference = LJ.live_layer(spark, src)
    assert _rows(layer.outcomes().select("seq", "status", "event_date", "weather_seq"), ["seq"]) == \
        _rows(reference.outcomes().select("seq", "status", "event_date", "weather_seq"), ["seq"])
    assert _rows(layer.counters(), ["years", "months"]) == _rows(reference.counters(), ["years", "months"])
    assert _rows(layer.latest(), ["event_date"]) == _rows(reference.latest(), ["event_date"])
    n_msgs = spark.read.parquet(os.path.join(src, "crime_topic.parquet")).count()
    assert layer.outcomes().count() == n_msgs


def test_topics_can_be_given_as_streams(spark, tmp_path):
    src = data_dir("sf0.001")
    topics = []
    for name in ("crime_topic", "weather_topic"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{tmp_path}/{name}")
        topics.append(read_topic_stream(spark, f"{tmp_path}/{name}"))
    layer = LiveLayer(spark, f"{tmp_path}/live")
    layer.run_available(*topics)
    assert _rows(layer.counters(), ["years", "months"]) == _rows(LJ.stream_monthly_counters(spark, src), ["years", "months"])


def test_rerun_is_idempotent(spark):
    src = data_dir("sf0.01")
    before = _rows(LJ.stream_monthly_counters(spark, src), ["years", "months"])
    again = _rows(LJ.stream_monthly_counters(spark, src), ["years", "months"])
    assert before == again


def test_counters_laws(spark):
    src = data_dir("odd")
    rows = LJ.merged_monthly_counters(spark, src).collect()
    assert rows
    for r in rows:
        for c in ("fog_total", "rain_total", "snow_total", "hail_total", "thunder_total",
                  "tornado_total", "clear_total"):
            assert 0 <= r[c] <= r["total_crime"]


def test_compaction_keeps_served_values(spark):
    src = data_dir("sf0.01")
    merged = _rows(LJ.merged_monthly_counters(spark, src), ["years", "months"])
    served = _rows(LJ.served_counters(spark, src), ["years", "months"])
    assert merged == served
    once = _rows(LJ.compact_live_deltas(spark, src), ["years", "months"])
    twice = _rows(LJ.compact_live_deltas(spark, src), ["years", "months"])
    assert once == twice


def test_republish_replaces_only_that_year(spark):
    src = data_dir("sf0.01")
    merged = {(r.years, r.months): r for r in LJ.merged_monthly_counters(spark, src).collect()}
    out = {(r.years, r.months): r for r in LJ.republish_year(spark, src, year=2001).collect()}
    assert set(out) == set(merged)
    for key, row in out.items():
        if key[0] != 2001:
            assert row == merged[key]
