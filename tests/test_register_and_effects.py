"""The incident register, weather effects and restated counters against brute-force versions."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from skyblotter.operators.register import UPDATE_TIME, latest_lines
from skyblotter.plans import expected_sql as X
from skyblotter.plans import jobs, live_jobs
from skyblotter.schemas import CONDITIONS, FLAGS, RAW_INCIDENT_FIELDS
from skyblotter.sources.incidents import scan_incident_csv
from tests.conftest import data_dir, duck_for

SCALES = ["sf0.01", "odd"]


def _updated(text):
    if text and re.fullmatch(UPDATE_TIME.strip("^").replace(r"\z", ""), text):
        try:
            return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            pass
    return datetime.min


@pytest.mark.parametrize("scale", SCALES)
def test_register_holds_the_latest_line(spark, scale):
    lines = duck_for(data_dir(scale)).execute(f"SELECT {', '.join(RAW_INCIDENT_FIELDS)} FROM crime_raw").fetchall()
    by_id = defaultdict(list)
    for line in lines:
        if line[1] not in (None, "", "ID"):
            by_id[line[1]].append(line)

    def rank(line):
        fields = [(x is not None, (x or "").encode()) for x in line]
        return _updated(line[RAW_INCIDENT_FIELDS.index("updatedate")]), sum(f[0] for f in fields), fields

    kept = ["id", "casenumber", "block", "primarytype", "description", "location", "arrest", "domestic", "updatedate"]
    expected = {
        i: (*[max(same, key=rank)[RAW_INCIDENT_FIELDS.index(c)] for c in kept], len(same)) for i, same in by_id.items()}
    got = jobs.current_incident_register(spark, data_dir(scale))
    assert {r.id: (*[r[c] for c in kept], r.lines) for r in got.collect()} == expected


def test_files_can_be_merged_in_any_order(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/crime_raw.parquet")
    parts = raw.randomSplit([0.5, 0.5], 1)
    whole = sorted(map(str, latest_lines(raw).collect()))
    for first, second in (parts, parts[::-1]):
        assert sorted(map(str, latest_lines(second, latest_lines(first)).collect())) == whole


def test_every_line_of_a_file_is_a_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"x, ""y""",c\n\n2\n')
    rows = scan_incident_csv(spark, str(tmp_path)).select("unuse", "id", "casenumber").collect()
    assert sorted(map(tuple, rows)) == [("", None, None), ("1", 'x, "y"', "c"), ("2", None, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_weather_effects(spark, scale):
    con, days = duck_for(data_dir(scale)), defaultdict(set)
    for y, m, d, *flags in con.execute(
            f"SELECT year, month, day, {', '.join(FLAGS)} FROM weather_summary WHERE station IN "
            "(SELECT code FROM stations WHERE name = 'ORD')").fetchall():
        try:
            days[datetime(y, m, d).strftime("%Y-%m-%d")] |= {f for f, x in zip(FLAGS, flags) if x}
        except ValueError:
            pass
    counts = Counter({(t, d): n for t, d, n in con.execute(
        X.WEATHER_JOINED_WITH + "SELECT primarytype, new_happeddate, count(*) FROM cleaned GROUP BY 1, 2").fetchall() if d in days})
    months = defaultdict(list)
    for d in days:
        months[d[:7]].append(d)
    got = {(r.primarytype, r.condition): (r.incidents, r.rate_ratio) for r in jobs.weather_effect_by_type(spark, data_dir(scale)).collect()}
    assert set(got) == {(t, c) for t, _ in counts for c in CONDITIONS}
    for (kind, condition), (incidents, ratio) in got.items():
        found = above = below = 0
        for month in months.values():
            here = [d for d in month if (condition in days[d] if condition != "clear" else not days[d])]
            a = sum(counts[kind, d] for d in here)
            b = sum(counts[kind, d] for d in month) - a
            found += a
            above += a * (len(month) - len(here)) / len(month)
            below += b * len(here) / len(month)
        assert incidents == found
        assert ratio == (pytest.approx(above / below) if below else None)


@pytest.mark.parametrize("scale", SCALES)
def test_restated_counters(spark, scale):
    folder = data_dir(scale)
    weather = {r.event_date: r for r in live_jobs.stream_latest_weather(spark, folder).collect()}
    expected = defaultdict(Counter)
    for r in live_jobs.stream_outcomes(spark, folder).collect():
        if r.status != "rejected" and r.event_date in weather:
            true = [f"{f}_total" for f in FLAGS if weather[r.event_date][f]] or ["clear_total"]
            expected[r.event_date.year, r.event_date.month].update(
                ["total_crime", *true] + ["recovered"] * (r.status == "no_weather"))
    got = {(r.years, r.months): Counter({c: n for c, n in r.asDict().items() if c not in ("years", "months") and n})
           for r in live_jobs.restate_live_counters(spark, folder).collect()}
    assert got == expected
    live = {(r.years, r.months): r.total_crime for r in live_jobs.stream_monthly_counters(spark, folder).collect()}
    assert {k: n for k, r in got.items() if (n := r["total_crime"] - r["recovered"])} == live
