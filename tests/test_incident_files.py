"""Incident CSV files with line breaks in quoted fields, on rows made up for the test."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from skyblotter.schemas import RAW_INCIDENT_FIELDS
from skyblotter.sources.incidents import scan_incident_csv

TEXTS = ["plain", "a, b", 'said "no"', "two\nlines", "\n", 'x\n"y"\n\nz', "é\r\nü", "", '"']


def made_up_rows():
    return [[str(i)] + [TEXTS[(i * 7 + k) % len(TEXTS)] if (i + k) % 5 == 0 else f"v{k}" for k in range(1, 23)] for i in range(700)]


@pytest.mark.parametrize("split_bytes", [900, 1 << 27])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, split_bytes):
    out, rows = io.StringIO(), made_up_rows()
    csv.writer(out, lineterminator="\n").writerows(rows[:350])
    out.write("\n\n")  # blank lines are rows too
    csv.writer(out, lineterminator="\n").writerows(rows[350:])
    (tmp_path / "a.csv").write_bytes(out.getvalue().encode())
    (tmp_path / "b.csv").write_text('7,"open\nfield"\n8')
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        for name in names:
            spark.conf.set(name, str(split_bytes))
        got = [tuple(r) for r in scan_incident_csv(spark, str(tmp_path), multiline=True).collect()]
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    nothing = (None,) * (len(RAW_INCIDENT_FIELDS) - 1)
    expected = [(r[0], *(x or None for x in r[1:])) for r in rows]
    expected += [("", *nothing)] * 2 + [("7", "open\nfield", *nothing[1:]), ("8", *nothing)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_only_records_in_several_blocks_are_shuffled(spark, tmp_path):
    """The others stay in the tasks that read them, which are more than a shuffle has."""
    with open(tmp_path / "a.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows(made_up_rows())
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        for name in names:
            spark.conf.set(name, "4000")
        tasks = scan_incident_csv(spark, str(tmp_path), multiline=True).select("unuse", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(tasks) == 700
    assert len({r.task for r in tasks}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("split_bytes", [50, 1 << 27])
def test_records_longer_than_batches_and_blocks(spark, tmp_path, split_bytes):
    rows = [(str(i), "\n".join(f'{k} "é"' for k in range(i % 23))) for i in range(60)]
    for name in "ab":
        with open(tmp_path / f"{name}.csv", "w", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows(rows)
    (tmp_path / "c.csv").write_text('x,"never\nclosed\n1')
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 1,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        got = [tuple(r)[:2] for r in scan_incident_csv(spark, str(tmp_path), multiline=True).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = [(i, text or None) for i, text in rows] * 2 + [("x", "never\nclosed\n1")]
    assert sorted(got, key=str) == sorted(expected, key=str)
