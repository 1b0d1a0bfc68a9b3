"""Counts under the nearest station's weather against a brute-force version."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from skyblotter.operators import nearest
from skyblotter.plans import jobs
from skyblotter.schemas import FLAGS
from tests.conftest import data_dir, duck_for


def angle(a, b):
    """Great-circle distance of two (latitude, longitude) pairs on a sphere of radius 1."""
    (p, x), (q, y) = (map(math.radians, place) for place in (a, b))
    return 2 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2))


def in_range(place):
    return None not in place and abs(place[0]) <= 90 and abs(place[1]) <= 180


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_counts_of_nearest_stations(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    stations = [(c, (a, b)) for c, a, b in con.execute("SELECT code, latitude, longitude FROM stations").fetchall() if in_range((a, b))]
    weather = defaultdict(list)
    for station, y, m, d, *flags in con.execute(f"SELECT station, year, month, day, {', '.join(FLAGS)} FROM weather_summary").fetchall():
        weather[station, "%04d-%02d-%02d" % (y, m, d)].append([f"{f}_total" for f, x in zip(FLAGS, flags) if x] or ["clear_total"])
    expected, closest = defaultdict(Counter), {}
    for r in jobs.clean_incident_file(spark, folder).select("new_happeddate", "latitude", "longitude").collect():
        texts = r.latitude or "", r.longitude or ""
        if not r.new_happeddate or not all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) for t in texts):
            continue
        place = float(texts[0]), float(texts[1])
        if in_range(place):
            if place not in closest:
                closest[place] = min((angle(place, at), code) for code, at in stations)[1]
            for true in weather[closest[place], r.new_happeddate]:
                expected[closest[place], int(r.new_happeddate[:4]), int(r.new_happeddate[5:7])].update(["total_crime", *true])
    rows = jobs.nearest_station_monthly_counts(spark, folder).collect()
    assert rows
    assert {tuple(r)[:3]: Counter({c: n for c, n in r.asDict().items() if n and c not in ("station_code", "years", "months")})
            for r in rows} == expected


def test_ties_and_missing_stations(spark):
    places = spark.createDataFrame([(0.0, 0.0), (10.0, 179.0)], "latitude double, longitude double")
    schema = "code string, latitude double, longitude double"
    stations = spark.createDataFrame([("b", 0.0, 1.0), ("a", 0.0, -1.0), ("B", 10.0, -179.0), ("x", None, 0.0), ("y", 0.0, 500.0)], schema)
    got = {r.latitude: r.station_code for r in nearest.nearest_station(places, stations).collect()}
    assert got == {0.0: "a", 10.0: "B"}
    assert nearest.nearest_station(places, stations.where("latitude is null")).collect() == []


def test_many_stations_all_over_the_world(spark):
    """Crowded and lonely stations, the poles and the date line, on places made up for the test."""
    rng = random.Random(6)

    def anywhere():
        return math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)

    stations = [anywhere() for _ in range(300)] + [(41.9 + rng.gauss(0, 0.2), -87.6 + rng.gauss(0, 0.2)) for _ in range(300)]
    stations += [(90.0, 0.0), (-89.9, 10.0), (0.0, 180.0), (0.5, -179.9)]
    places = [anywhere() for _ in range(300)] + [(41.9 + rng.gauss(0, 0.3), -87.6 + rng.gauss(0, 0.3)) for _ in range(300)]
    places += [(90.0, 50.0), (-90.0, 0.0), (0.2, 179.99), (0.2, -180.0)]
    names = spark.createDataFrame([(f"{i:05}", a, b) for i, (a, b) in enumerate(stations)], "code string, latitude double, longitude double")
    rows = nearest.nearest_station(spark.createDataFrame(places, "latitude double, longitude double"), names).collect()
    assert len(rows) == len(places)
    for r in rows:
        at = r.latitude, r.longitude
        assert angle(at, stations[int(r.station_code)]) <= min(angle(at, s) for s in stations) + 1e-12
