"""Served counters while batches, files and applications come and go."""

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from skyblotter.operators.ordered import last_before, width_for
from skyblotter.plans import live_jobs as LJ
from skyblotter.plans.expected_live_sql import RESUME_FROM_STORE_DUMP_SQL
from skyblotter.plans.file_counts import FileCounts
from skyblotter.plans.jobs import monthly_counts
from skyblotter.schemas import COUNTERS, TOPIC_SCHEMA
from skyblotter.streaming.live import LiveLayer
from skyblotter.streaming.served import ServedCounters
from tests.conftest import assert_same_rows, data_dir, duck_for


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def split_topics(spark, source, target, cuts, parts=None):
    """Both topics as folders of one file for each range of ``seq``; ``parts`` chooses some."""
    for topic in ("crime_topic", "weather_topic"):
        messages = spark.read.schema(TOPIC_SCHEMA).parquet(f"{source}/{topic}.parquet")
        edges = [-1, *cuts, 1 << 60]
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            if parts is None or i in parts:
                messages.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(
                    f"{target}/{topic}.parquet")


def cuts_of(spark, source, *shares):
    seqs = spark.read.parquet(f"{source}/crime_topic.parquet").select("seq")
    return [int(x) for x in seqs.approxQuantile("seq", list(shares), 0.0)]


def test_a_new_deployment_is_empty(spark, tmp_path):
    layer = LiveLayer(spark, f"{tmp_path}/live")
    assert layer.last_batch() == -1
    assert not layer.latest().collect() and not layer.outcomes().collect() and not layer.counters().collect()


def test_a_topic_may_be_read_faster_than_the_other(spark, tmp_path):
    """Incidents come in two files, weather in many: with a file at a time, incidents are far ahead."""
    source = data_dir("sf0.001")
    for topic, cuts in (("crime_topic", cuts_of(spark, source, 0.5)), ("weather_topic", cuts_of(spark, source, 0.2, 0.4, 0.6, 0.8))):
        split_topics(spark, source, f"{tmp_path}/{topic}", cuts)
    layer = LiveLayer(spark, f"{tmp_path}/live")
    layer.run_available(f"{tmp_path}/crime_topic/crime_topic.parquet", f"{tmp_path}/weather_topic/weather_topic.parquet",
                        max_files_per_trigger=1)
    columns = ["seq", "status", "event_date", "weather_seq"]
    assert rows(layer.outcomes().select(columns), "seq") == rows(LJ.stream_outcomes(spark, source), "seq")
    assert rows(layer.latest(), "event_date") == rows(LJ.stream_latest_weather(spark, source), "event_date")
    assert layer.outcomes().select("batch_id").distinct().count() > 2


def test_readers_leave_out_unfinished_batches(spark, tmp_path):
    source = data_dir("sf0.001")
    layer = LiveLayer(spark, f"{tmp_path}/live")
    layer.run_available(f"{source}/{{crime_topic.parquet}}", f"{source}/{{weather_topic.parquet}}")
    before = rows(layer.outcomes(), "seq"), rows(layer.counters(), "years", "months")
    for table in ("outcomes", "deltas"):  # what a batch leaves that stopped halfway
        shutil.copytree(f"{tmp_path}/live/{table}/batch_id=0", f"{tmp_path}/live/{table}/batch_id=2")
    assert (rows(layer.outcomes(), "seq"), rows(layer.counters(), "years", "months")) == before


def test_a_batch_that_lands_during_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    cuts = cuts_of(spark, source, 0.3, 0.7)
    layer = LiveLayer(spark, f"{tmp_path}/live")
    served = ServedCounters(layer)

    def arrive(part):
        split_topics(spark, source, str(tmp_path), cuts, [part])
        layer.run_available(f"{tmp_path}/crime_topic.parquet", f"{tmp_path}/weather_topic.parquet")

    arrive(0)
    nothing = layer.counters().limit(0).select(F.lit("").alias("yearsmonth"), *COUNTERS)
    served.replace(nothing, "x")
    arrive(1)
    name = served._name

    def slowly(*given):
        arrive(2)
        name(*given)

    monkeypatch.setattr(served, "_name", slowly)
    row = served.compact()
    assert row.through_batch < layer.last_batch()
    expected = {f"{r.years}{r.months}": tuple(r)[2:] for r in LJ.stream_monthly_counters(spark, source).collect()}
    assert {r.yearsmonth: tuple(r)[1:] for r in served.read().collect()} == expected
    monkeypatch.undo()
    served.compact()
    assert {r.yearsmonth: tuple(r)[1:] for r in served.read().collect()} == expected


def test_only_new_files_are_counted(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    for table in ("stations", "weather_summary"):
        shutil.copy(f"{source}/{table}.parquet", tmp_path)
    os.mkdir(f"{tmp_path}/crime_raw.parquet")
    read, paths = type(spark.read).parquet, []
    monkeypatch.setattr(type(spark.read), "parquet", lambda reader, *p, **k: paths.extend(p) or read(reader, *p, **k))
    lines = spark.read.parquet(f"{source}/crime_raw.parquet")
    for name, part in zip("abc", lines.randomSplit([1.0, 1.0, 1.0], 4)):
        part.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        file = next(f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/{name}/{file}", f"{tmp_path}/crime_raw.parquet/{name}.parquet")
        paths.clear()
        FileCounts(spark, str(tmp_path)).read().collect()
        assert [os.path.basename(p) for p in paths if "crime_raw" in p] == [f"{name}.parquet"]
    assert rows(FileCounts(spark, str(tmp_path)).read(), "years", "months") == rows(monthly_counts(spark, source), "years", "months")
    os.remove(f"{tmp_path}/crime_raw.parquet/a.parquet")
    spark.read.parquet(f"{tmp_path}/b", f"{tmp_path}/c").write.parquet(f"{tmp_path}/less/crime_raw.parquet")
    for table in ("stations", "weather_summary"):
        shutil.copy(f"{source}/{table}.parquet", f"{tmp_path}/less")
    left = rows(FileCounts(spark, str(tmp_path)).read(), "years", "months")
    assert left == rows(monthly_counts(spark, f"{tmp_path}/less"), "years", "months")


def test_numbers_made_of_time_are_put_in_buckets_of_bounded_size(spark):
    """Message numbers of a broker grow by millions for each millisecond; a date that all name is still spread."""
    step, n = 1 << 22, 300_000
    messages = spark.range(n).select(F.lit("x").alias("k"), (F.col("id") * step + 5).alias("at"), F.col("id").alias("v"))
    width = width_for(5, (n - 1) * step + 5, n)
    sizes = [r[1] for r in messages.groupBy(F.floor(F.col("at") / width)).count().collect()]
    assert 4 <= len(sizes) <= 6 and max(sizes) <= 70_000
    wrong = last_before(messages, ["k"], "at", "v", width).where("not (before <=> if(v > 0, v - 1, null))")
    assert wrong.count() == 0


RESUME = """
import sys
from pyspark.sql import SparkSession
from skyblotter.plans.live_jobs import resume_from_store_dump
folder, shared, target = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", shared).config("spark.skyblotter.deployment", "resumed").getOrCreate())
resume_from_store_dump(spark, folder).write.parquet(target)
"""


def test_another_application_goes_on_counting(spark, tmp_path):
    source, tables = data_dir("sf0.001"), f"{tmp_path}/tables"
    os.mkdir(tables)
    shutil.copy(f"{source}/store_cells.parquet", tables)
    cuts, results = cuts_of(spark, source, 0.8), []
    for part in (0, 1):
        split_topics(spark, source, tables, cuts, [part])
        subprocess.run([sys.executable, "-c", RESUME, tables, f"{tmp_path}/shared", f"{tmp_path}/{part}"], check=True, timeout=300)
        results.append(spark.read.parquet(f"{tmp_path}/{part}"))
    duck = duck_for(source).execute(RESUME_FROM_STORE_DUMP_SQL)
    assert_same_rows([tuple(r) for r in results[1].collect()], duck.fetchall(), results[1].columns)
    totals = [r.agg(F.sum("total_crime")).first()[0] for r in results]
    assert totals[0] < totals[1]
