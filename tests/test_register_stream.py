"""Counts of distinct incidents from a stream of files, against a count over the whole register."""

from collections import Counter, defaultdict

import pytest

from skyblotter.plans import jobs
from skyblotter.schemas import FLAGS, RAW_INCIDENT_SCHEMA
from skyblotter.streaming.register import IncidentRegister
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_counts_of_distinct_incidents(spark, scale):
    folder = data_dir(scale)
    weather = defaultdict(set)
    for y, m, d, *flags in duck_for(folder).execute(
            f"SELECT year, month, day, {', '.join(FLAGS)} FROM weather_summary WHERE station IN (SELECT code FROM stations WHERE name = 'ORD')").fetchall():
        weather["%04d-%02d-%02d" % (y, m, d)] |= {f for f, x in zip(FLAGS, flags) if x}
    expected = defaultdict(Counter)
    for r in jobs.current_incident_register(spark, folder).collect():
        if r.new_happeddate in weather:
            found = weather[r.new_happeddate] or {"clear"}
            expected[int(r.new_happeddate[:4]), int(r.new_happeddate[5:7])].update(["total_crime", *(f"{f}_total" for f in found)])
    got = {(r.years, r.months): {c: n for c, n in r.asDict().items() if n and c not in ("years", "months")}
           for r in jobs.stream_register_counters(spark, folder).collect()}
    assert got == expected and got


def test_files_may_come_in_any_order_and_twice(spark, tmp_path):
    """An incident gets a new date in a later line, another one a line without a date. Both are made up for the test."""
    def line(number, date, updated, block="a"):
        given = {"unuse": "1", "id": number, "happeddate": date, "updatedate": updated, "block": block}
        return tuple(given.get(c) for c in RAW_INCIDENT_SCHEMA.fieldNames())

    files = [
        [line("1", "01/05/2020", "01/06/2020 10:00:00 AM"), line("2", "01/05/2020", ""), line("ID", "Date", "")],
        [line("1", "02/07/2020", "02/08/2020 01:00:00 PM"), line("3", "02/07/2020", "")],
        [line("2", "unknown", "01/07/2020 10:00:00 AM"), line("1", "03/01/2020", "01/01/2020 10:00:00 AM")],
    ]
    for name, order in (("forth", [0, 1, 2, 1]), ("back", [2, 0, 1, 0, 2])):
        register = IncidentRegister(spark, f"{tmp_path}/{name}/register")
        for i in order:
            spark.createDataFrame(files[i], RAW_INCIDENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/files")
            register.run_available(f"{tmp_path}/{name}/files")
        assert {(str(r.date), r.n) for r in register.incidents_by_date().collect()} == {("2020-02-07", 2)}
