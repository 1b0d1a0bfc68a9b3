"""Queries without an exact statement, checked against brute-force counts or their
acceptance rules (approximation bounds, held-out accuracy)."""

import math

import numpy as np
import pandas as pd
import pytest

from skyblotter.plans import expected_sql as X
from skyblotter.plans import jobs as J
from skyblotter.plans import model_jobs as MJ
from tests.conftest import data_dir, duck_for

SCALES = ["sf0.01", "odd"]


def _duck(folder, tail):
    return duck_for(folder).execute(X.WEATHER_JOINED_WITH + tail).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_blocks_within_bound(spark, scale):
    folder = data_dir(scale)
    exact = {(y, m): n for y, m, n in _duck(
        folder, "SELECT years, months, count(DISTINCT block) FROM with_weather GROUP BY 1, 2")}
    est = {(r.years, r.months): r.distinct_blocks for r in J.approx_distinct_blocks_by_month(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_quantiles_within_bound(spark, scale):
    folder = data_dir(scale)
    daily = duck_for(folder).execute(X.DAILY_CONDITION_COUNTS_SQL).df()
    got = {r.condition: r for r in J.approx_daily_count_quantiles(spark, folder).collect()}
    assert set(got) == {"clear", "fog", "rain", "snow", "hail", "thunder", "tornado"}
    for c, r in got.items():
        vals = np.sort(daily[f"{c}_total"].to_numpy())
        vals = vals[vals >= 1]
        assert r.days == len(vals)
        if len(vals) == 0:
            assert r.p50 is None and r.p90 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(v - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_blocks_bounds(spark, scale):
    folder = data_dir(scale)
    rows = _duck(folder, "SELECT block, count(*) FROM cleaned WHERE new_happeddate IS NOT NULL "
                         "AND block IS NOT NULL GROUP BY block")
    total = sum(n for _, n in rows)
    share = {b: n / total for b, n in rows}
    got = {r.block: r.est_share for r in J.heavy_blocks(spark, folder).collect()}
    for b, s in share.items():
        if s >= 0.01:
            assert b in got and abs(got[b] - s) <= 0.05 * s
        if s < 0.009:
            assert b not in got


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_is_the_complement_of_reached_lines(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    scanned = con.execute("SELECT count(*) FROM crime_raw").fetchone()[0]
    reached = _duck(folder, """SELECT count(*) FROM raw_kept r WHERE EXISTS (
        SELECT 1 FROM cleaned c JOIN stations s ON c.cityname = s.name JOIN weather_summary w
          ON w.station = s.code AND make_date(w.year, w.month, w.day) = CAST(c.new_happeddate AS DATE)
        WHERE c.new_happeddate = strftime(try_cast(CASE WHEN r._p <> '' THEN printf('%04d-%02d-%02d',
              try_cast(split_part(r._p, '/', 3) AS INT), try_cast(split_part(r._p, '/', 1) AS INT),
              try_cast(split_part(r._p, '/', 2) AS INT)) END AS DATE), '%Y-%m-%d') LIMIT 1)""")[0][0]
    q = J.incident_quarantine(spark, folder)
    assert q.count() == scanned - reached
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"short_line", "bad_date", "no_station", "no_weather"}
    short = con.execute("SELECT count(*) FROM crime_raw WHERE happeddate IS NULL OR unuse IS NULL").fetchone()[0]
    assert q.where("reason = 'short_line'").count() == short


@pytest.mark.parametrize("scale", SCALES)
def test_multiplied_incidents_total(spark, scale):
    folder = data_dir(scale)
    got = J.multiplied_incidents(spark, folder)
    multiplied_rows = got.groupBy().sum("output_rows").first()[0] or 0
    # Rows of the weather join that come from lines producing two or more rows.
    total_join = _duck(folder, "SELECT count(*) FROM with_weather")[0][0]
    single = _duck(folder, """SELECT count(*) FROM cleaned c WHERE (
        SELECT count(*) FROM stations s JOIN weather_summary w ON w.station = s.code
        WHERE s.name = c.cityname AND make_date(w.year, w.month, w.day) = CAST(c.new_happeddate AS DATE)) = 1""")[0][0]
    assert multiplied_rows + single == total_join
    assert got.where("output_rows < 2").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_store_counter_drift_brute_force(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    store = {(r[1], r[2]): r[3:] for r in con.execute(X.IMPORT_MONTH_CELLS_SQL).fetchall()}
    batch = {(r[0], r[1]): r[2:] for r in con.execute(X.MONTHLY_CONDITION_COUNTS_SQL).fetchall()}
    got = {(r.years, r.months): r for r in J.store_counter_drift(spark, folder).collect()}
    assert set(got) == set(store) | set(batch)
    for k, r in got.items():
        s, b = store.get(k), batch.get(k)
        assert r.store_total == (s[0] if s else None)
        assert r.batch_total == (b[0] if b else None)
        expect = s is None or b is None or any(x is None or x != y for x, y in zip(s, b))
        assert r.differs == expect


def test_daily_model_beats_month_mean(spark):
    folder = data_dir("sf0.01")
    pred = MJ.daily_count_weather_model(spark, folder).toPandas()
    pred["event_date"] = pd.to_datetime(pred.event_date)
    daily = duck_for(folder).execute(X.DAILY_CONDITION_COUNTS_SQL).df().sort_values("event_date")
    daily["event_date"] = pd.to_datetime(daily.event_date)
    n = len(daily)
    k = max(1, int(n * 0.2))
    test, train = daily.iloc[n - k:], daily.iloc[: n - k]
    assert sorted(pred.event_date) == sorted(test.event_date)
    month_mean = train.groupby(train.event_date.map(lambda d: d.month)).total_crime.mean()
    overall = train.total_crime.mean()
    merged = test.merge(pred, on="event_date")
    base = merged.event_date.map(lambda d: month_mean.get(d.month, overall))
    assert (merged.predicted >= 0).all() and np.isfinite(merged.predicted).all()
    mae = np.mean(np.abs(merged.actual - merged.predicted))
    assert mae <= 1.05 * np.mean(np.abs(merged.actual - base))


@pytest.mark.parametrize("scale", SCALES)
def test_weather_history_keeps_every_row(spark, scale):
    folder = data_dir(scale)
    n = duck_for(folder).execute("SELECT count(*) FROM weather_summary").fetchone()[0]
    hist = MJ.ingest_daily_weather_history(spark, folder)
    assert hist.groupBy().sum("copies").first()[0] == n
    assert hist.where("meanvisibility = 999.9").count() == 0
    conflicting = duck_for(folder).execute(X.WEATHER_DUPLICATE_DAYS_SQL).fetchall()
    assert hist.where("conflicting").select("station", "year", "month", "day").distinct().count() == \
        sum(1 for r in conflicting if r[5])
