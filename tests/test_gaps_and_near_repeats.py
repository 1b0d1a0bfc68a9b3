"""Filled weather gaps and near repeats on made-up places: crowded, lonely, equal and without a type."""

import math
import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from skyblotter.operators.enrich import join_daily_weather
from skyblotter.operators.gaps import complete_history
from skyblotter.operators.repeats_nearby import near_repeat_risk
from skyblotter.schemas import RAW_INCIDENT_FIELDS, STATION_SCHEMA, WEATHER_SCHEMA

START = date(2020, 1, 1)


def weather_rows(days_by_station, flag=True):
    for station, days in days_by_station.items():
        for n in days:
            d = START + timedelta(n)
            yield station, d.year, d.month, d.day, 50.0, 999.9, None, flag, None, None, None, None, None


def point(latitude, longitude):
    p, x = math.radians(latitude), math.radians(longitude)
    return math.cos(p) * math.cos(x), math.cos(p) * math.sin(x), math.sin(p)


def test_gaps_all_over_the_world(spark):
    rng = random.Random(4)
    places = {f"{i:03}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(60)}
    places |= {f"{i:03}": (50 + rng.gauss(0, 0.3), 8 + rng.gauss(0, 0.3)) for i in range(60, 100)}
    # The ends of the range are always there, so that each station's calendar is whole. Nobody has day 7.
    days = {s: {0, 19} | {n for n in range(1, 19) if n != 7 and rng.random() < 0.3} for s in places}
    stations = spark.createDataFrame([(None, s, None, *at) for s, at in places.items()], STATION_SCHEMA)
    rows = complete_history(spark.createDataFrame(list(weather_rows(days)), WEATHER_SCHEMA), stations).collect()
    assert len(rows) == 20 * len(places)
    for r in rows:
        n = (date(r.year, r.month, r.day) - START).days
        having = [s for s in places if n in days[s]]
        if n in days[r.station]:
            assert r.source_station == r.station
        elif n == 7:
            assert r.source_station is None and r.fog is None and r.meantemperature is None
        else:
            here = point(*places[r.station])
            assert r.source_station == min(having, key=lambda s: math.dist(here, point(*places[s])))
            assert (r.fog, r.rain, r.meantemperature, r.meanvisibility, r.meanwindspeed) == (True, False, 50.0, None, None)


def test_ties_and_stations_without_position(spark):
    stations = spark.createDataFrame(
        [("a", "b", "", 0.0, 1.0), ("a", "a", "", 0.0, -1.0), ("a", "m", "", 0.0, 0.0), ("a", "m", "", 0.0, 0.0), ("a", "x", "", None, 0.0),
         ("a", "y", "", 0.0, 200.0)], STATION_SCHEMA)
    days = {"a": [0, 1, 2], "b": [0, 1, 2], "m": [0, 2], "x": [0, 2], "y": [0, 2], "unlisted": [0, 2]}
    weather = spark.createDataFrame(list(weather_rows(days)) + list(weather_rows({"m": [3]}, None)), WEATHER_SCHEMA)
    history = complete_history(weather, stations)
    got = {(r.station, r.day): r.source_station for r in history.collect() if r.source_station != r.station}
    assert got == {("m", 2): "a", ("m", 4): None, ("x", 2): None, ("y", 2): None, ("unlisted", 2): None}
    incident = spark.createDataFrame([(2020, 1, 2, "m")], "years int, months int, days int, station_code string")
    assert join_daily_weather(incident, weather).count() == 0
    assert [r.fog_delay for r in join_daily_weather(incident, history).collect()] == [1]
    assert complete_history(weather.limit(0), stations).count() == 0
    assert complete_history(weather, stations.limit(0)).where("source_station != station").count() == 0


def incidents(spark, rows):
    fields = ", ".join(f"{c} string" for c in RAW_INCIDENT_FIELDS)
    blank = dict.fromkeys(RAW_INCIDENT_FIELDS)
    return spark.createDataFrame(
        [tuple({**blank, "primarytype": kind, "happeddate": (START + timedelta(n)).strftime("%m/%d/%Y"),
                "xcoordinate": str(x), "ycoordinate": str(y)}.values()) for kind, n, x, y in rows], fields)


def by_hand(rows):
    last, starts, repeated = max(r[1] for r in rows), Counter(), Counter()
    for kind, n, x, y in rows:
        if n <= last - 56:
            starts[kind] += 1
            repeated.update({(kind, (m - n + 6) // 7) for other, m, a, b in rows
                             if other == kind and 0 < m - n <= 56 and (x - a) ** 2 + (y - b) ** 2 <= 1_000_000})
    return {(kind, week): (n, repeated[kind, week]) for kind, n in starts.items() for week in range(1, 9)}


def test_near_repeats_in_crowded_and_quiet_places(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["THEFT", None, ""]), rng.randrange(200), rng.randrange(12_000), rng.randrange(9_000)) for _ in range(900)]
    rows += [("THEFT", rng.randrange(200), 4_096 + rng.randrange(-700, 700), rng.randrange(900)) for _ in range(600)]
    rows += rows[:50]
    expected = by_hand(rows)
    got = {(r.primarytype, r.week): (r.incidents, r.repeated) for r in near_repeat_risk(incidents(spark, rows)).collect()}
    assert got == expected
    moved = near_repeat_risk(incidents(spark, [(k, n, x + 777, y + 5_555) for k, n, x, y in rows]))
    assert {(r.primarytype, r.week): (r.incidents, r.repeated) for r in moved.collect()} == expected


def test_near_repeats_at_the_limits(spark):
    rows = [("A", 0, 5_000, 5_000), ("A", 0, 5_000, 5_000), ("A", 7, 5_600, 5_800), ("A", 8, 4_000, 5_000), ("A", 15, 6_001, 5_000),
            ("B", 20, 5_000, 5_000), ("A", 56, 5_000, 4_000)]
    got = {r.week: (r.incidents, r.repeated) for r in near_repeat_risk(incidents(spark, rows)).collect()}
    assert got == {w: (2, 2 if w in (1, 2, 8) else 0) for w in range(1, 9)}
    assert near_repeat_risk(incidents(spark, rows).limit(0)).collect() == []


def test_near_repeats_never_broadcast_the_incidents(spark):
    """15,000 places far apart with an incident every two weeks, while only small tables may be broadcast."""
    place, day = F.col("id") % 15_000, (F.col("id") / 15_000).cast("int") * 14
    given = {"primarytype": F.lit("THEFT"), "happeddate": F.date_format(F.date_add(F.lit(START), day), "MM/dd/yyyy"),
             "xcoordinate": (place % 150 * 2_000).cast("string"), "ycoordinate": (F.floor(place / 150) * 2_000).cast("string")}
    rows = spark.range(150_000).select(*[given.get(c, F.lit(None).cast("string")).alias(c) for c in RAW_INCIDENT_FIELDS])
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "20m")
        got = {r.week: (r.incidents, r.repeated) for r in near_repeat_risk(rows).collect()}
    finally:
        spark.conf.set(limit, before)
    assert got == {w: (90_000, 0 if w % 2 else 90_000) for w in range(1, 9)}
