"""Rules of the live layer on small tables that each test builds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyblotter.functions.casts import to_smallint
from skyblotter.functions.dates import date_from_digit_strings
from skyblotter.functions.messages import INCIDENT, decode_messages
from skyblotter.operators.live import assign_weather, possible_resends, version_ranges
from skyblotter.operators.ordered import last_before
from skyblotter.operators.quality import date_spelling_profile
from skyblotter.plans import live_jobs
from skyblotter.schemas import FLAGS
from skyblotter.sources.serving import publish_monthly
from skyblotter.sources.topics import publish_messages
from tests.conftest import data_dir


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_last_before_does_not_depend_on_the_width(spark, width):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), i * 3 % 200, rng.choice([None, i])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, at long, v int")
    got = {(r.k, r.at, r.v): r.before for r in last_before(df, ["k"], "at", "v", width).collect()}
    for k, at, v in rows:
        earlier = [(a, x) for kk, a, x in rows if kk == k and a < at and x is not None]
        assert got[k, at, v] == (max(earlier)[1] if earlier else None)


def test_incidents_take_the_last_earlier_report(spark):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    flags = ", ".join(f"{f} boolean" for f in FLAGS)
    reports = [(day, s, s == 5, *[False] * 5, s != 5) for s in (2, 5)]
    versions = spark.createDataFrame(reports, f"event_date date, seq long, {flags}, clear boolean")
    incidents = spark.createDataFrame(
        [(1, None, True, day), (3, None, True, day), (9, None, True, day), (10, None, True, other), (11, None, False, None)],
        "seq long, arrival_ts timestamp_ntz, valid boolean, event_date date")
    for width in (1, 4, 100):
        got = {r.seq: (r.status, r.weather_seq, r.fog) for r in assign_weather(incidents, versions, width).collect()}
        assert got == {1: ("no_weather", None, None), 3: ("counted", 2, False), 9: ("counted", 5, True),
                       10: ("no_weather", None, None), 11: ("rejected", None, None)}
    assert {(r.seq, r.next_seq) for r in version_ranges(versions).collect()} == {(2, 5), (5, None)}


def test_resends_within_ten_minutes(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(1, "x", start), (2, "x", start + dt.timedelta(seconds=600)), (3, "x", start + dt.timedelta(seconds=1201)), (4, "y", start)]
    df = spark.createDataFrame(rows, "seq long, value string, arrival_ts timestamp_ntz")
    assert [tuple(r) for r in possible_resends(df).collect()] == [(2, 1)]


def test_resends_among_messages_out_of_order(spark):
    start, rng = dt.datetime(2024, 3, 1), random.Random(2)
    sent = [(i, rng.choice("xyz"), start + dt.timedelta(seconds=i * 60 + rng.randrange(-2000, 2000))) for i in range(300)]
    expected = {}
    for seq, value, at in sent:
        prior = [s for s, v, t in sent if v == value and s < seq and t >= at - dt.timedelta(seconds=600)]
        expected |= {seq: max(prior)} if prior else {}
    df = spark.createDataFrame(sent, "seq long, value string, arrival_ts timestamp_ntz")
    assert {r.seq: r.prior_seq for r in possible_resends(df).collect()} == expected


def test_date_spellings_with_line_breaks(spark):
    df = spark.createDataFrame([("03/07/2018",), ("03/07/2018\n",), ("03/07/2018 x\ny",), ("03/07/2018 ",)], "happeddate string")
    assert {r.spelling: r.rows for r in date_spelling_profile(df).collect()} == {"padded": 1, "padded_with_time": 1, "other": 2}


def test_only_whole_json_objects_and_plain_digits_are_accepted(spark):
    good = '{"year":"2024","month":"3","day":"15"}'
    texts = [good, f" {good}\n", good + ' {"x":1}', good + "junk{}", good + ",{}", good + "]", f"[{good}]", "nope", "", None,
             '{"year":"2024\\n","month":"3","day":"15"}']
    df = spark.createDataFrame(list(enumerate(texts)), "seq long, value string")
    assert [r.seq for r in decode_messages(df, INCIDENT).where("valid").orderBy("seq").collect()] == [0, 1]
    numbers = spark.createDataFrame([("11",), ("11.0",), ("11\n",), ("11.0\n",)], "t string")
    assert [r[0] for r in numbers.select(to_smallint("t")).collect()] == [11, 11, None, None]
    dates = spark.createDataFrame([("2024", "3", "1"), ("2024\n", "3", "1")], "y string, m string, d string")
    assert [r[0] for r in dates.select(date_from_digit_strings("y", "m", "d")).collect()] == [dt.date(2024, 3, 1), None]


def test_arrival_days_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for z in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", z)
            rows = [j(spark, data_dir("sf0.001")).collect() for j in (live_jobs.late_report_lag, live_jobs.status_counts_by_arrival_day)]
            found.append([sorted(map(tuple, r)) for r in rows])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_two_publishes_keep_both_and_a_repeat_adds_nothing(spark, tmp_path):
    folder = str(tmp_path / "topic")
    for publish, post in (("a", 1), ("b", 2), ("b", 2)):
        publish_messages(spark.createDataFrame([(post, "{}")], "post_id long, value string"), folder, publish)
    assert sorted(r.post_id for r in spark.read.parquet(folder).collect()) == [1, 2]


def test_publishing_a_month_replaces_it_alone(spark, tmp_path):
    path = str(tmp_path / "serving")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "yearsmonth string, total_crime long").select(
            "*", *[F.lit(0).cast("long").alias(f"{c}_total") for c in (*FLAGS, "clear")])

    publish_monthly(rows(("20011", 5), ("20012", 6)), path)
    got = publish_monthly(rows(("20012", 9)), path)
    assert {(r.yearsmonth, r.total_crime) for r in got.collect()} == {("20011", 5), ("20012", 9)}


def test_month_lookup_reads_stored_counts(spark):
    folder = data_dir("sf0.01")
    first = live_jobs.month_share_lookup(spark, folder, 2019, 7).collect()
    again = live_jobs.month_share_lookup(spark, folder, 2019, 7)
    assert again.collect() == first
    assert "crime_raw" not in again._jdf.queryExecution().toString()


def test_hours_and_months_count_the_same_incidents(spark):
    hours, months = (j(spark, data_dir("sf0.001")) for j in (live_jobs.live_window_condition_counts, live_jobs.stream_monthly_counters))
    assert dict(hours.dtypes)["window_start"] == "timestamp_ntz"
    assert all(r.window_start.minute == r.window_start.second == r.window_start.microsecond == 0 for r in hours.collect())
    sums = [df.groupBy().sum(*[c for c in df.columns if c.endswith("_total") or c == "total_crime"]).first() for df in (hours, months)]
    assert tuple(sums[0]) == tuple(sums[1])


def test_coverage_of_incident_dates(spark):
    from skyblotter.plans import jobs
    from tests.conftest import duck_for

    folder = data_dir("odd")
    [row] = jobs.station_history_coverage_by_site(spark, folder).collect()
    dates = {r[0] for r in jobs.clean_incident_file(spark, folder).select("new_happeddate").distinct().collect() if r[0]}
    days = duck_for(folder).execute("SELECT DISTINCT year, month, day FROM weather_summary WHERE station IN "
                                    "(SELECT code FROM stations WHERE name = 'ORD')").fetchall()
    assert tuple(row)[:3] == ("ORD", len(dates), len(dates & {"%04d-%02d-%02d" % d for d in days}))
