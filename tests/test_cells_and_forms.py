"""Cell export/import round trips and form-to-message encoding."""

import json

from pyspark.sql import functions as F

from skyblotter.operators.forms import incident_messages, weather_messages
from skyblotter.plans import jobs as J
from skyblotter.plans import live_jobs as LJ
from skyblotter.schemas import FORM_POST_SCHEMA, MONTHLY_SCHEMA
from skyblotter.sources import cells as C
from tests.conftest import data_dir


def test_month_cells_round_trip(spark):
    monthly = spark.createDataFrame(
        [(2001, 1, 9, 2, 3, 2, 0, 1, 0, 4), (2001, 11, 1, 0, 0, 0, 1, 0, 1, 0), (2020, 12, -5, 0, 0, 0, 0, 0, 0, 0)],
        MONTHLY_SCHEMA,
    )
    cells = C.export_month_cells(monthly).select(
        F.lit("month_counters").alias("table_name"), "row_key", "column", "value",
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("version_ts"))
    assert cells.where("row_key = '20011'").count() == 8
    back = C.import_month_cells(cells).drop("row_key")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, monthly.collect()))


def test_store_dump_import_latest_version_and_sparse(spark):
    ts = ["2024-01-01 00:00:00", "2024-02-01 00:00:00"]
    rows = [
        ("month_counters", "20241", "crime:total_crime", bytes.fromhex("0000000000000005"), ts[0]),
        ("month_counters", "20241", "crime:total_crime", bytes.fromhex("0000000000000007"), ts[1]),
        ("month_counters", "20241", "crime:fog_total", bytes.fromhex("00000002"), ts[0]),
        ("day_weather", "2024111", "weather:fog", bytes.fromhex("00"), ts[0]),
        ("day_weather", "2024111", "weather:fog", bytes.fromhex("ff"), ts[1]),
        ("day_weather", "2024111", "weather:rain", b"", ts[0]),
    ]
    cells = spark.createDataFrame(rows, "table_name string, row_key string, column string, value binary, version_ts string") \
        .withColumn("version_ts", F.col("version_ts").cast("timestamp"))
    m = C.import_month_cells(cells).first()
    assert (m.years, m.months, m.total_crime, m.fog_total, m.rain_total) == (2024, 1, 7, None, 0)
    w = C.import_weather_cells(cells).first()
    assert (w.fog, w.rain, w.snow, w.clear_derived) == (True, None, None, False)


def test_weather_cells_cover_latest(spark):
    src = data_dir("sf0.01")
    latest = LJ.stream_latest_weather(spark, src).count()
    assert LJ.export_weather_cells(spark, src).count() == 7 * latest


def test_form_messages(spark):
    # Made-up form posts for the test.
    posts = spark.createDataFrame([
        (1, None, "weather", "2024", "03", "5", "1", None, "", "0", None, "on"),
        (2, None, "crime", "2024", None, ' 7"', None, None, None, None, None, None),
    ], FORM_POST_SCHEMA)
    w = weather_messages(posts).first()
    assert w.value == ('{"year":"2024","month":"03","day":"5","clear":false,"fog":true,"rain":false,'
                       '"snow":false,"hail":true,"thunder":false,"tornado":true}')
    c = incident_messages(posts).first()
    assert json.loads(c.value) == {"year": "2024", "day": ' 7"'}
    assert c.value == '{"year":"2024","day":" 7\\""}'


def test_month_counts_round_trip_through_export(spark):
    src = data_dir("sf0.01")
    cells = J.export_month_cells(spark, src).select(
        F.lit("month_counters").alias("table_name"), "row_key", "column", "value",
        F.current_timestamp().alias("version_ts"))
    back = C.import_month_cells(cells).drop("row_key")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, J.monthly_counts(spark, src).collect()))
