import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("skyblotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="skyblotter-ck-"))
    yield session


TABLES = ("crime_raw", "stations", "weather_summary", "crime_topic", "weather_topic",
          "form_posts", "store_cells", "weather_observations", "orders", "customer", "nation", "region", "lineitem", "events")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if v != v:
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    return (1, str(v) if not isinstance(v, (int, bool)) else v)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, cols, rel=1e-9):
    """Order-independent equality of two row lists, doubles compared with tolerance."""
    a = sorted(spark_rows, key=lambda r: [_norm(x) for x in r])
    b = sorted(duck_rows, key=lambda r: [_norm(x) for x in r])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))), (c, ra, rb)
            elif isinstance(x, (bytes, bytearray)) or isinstance(y, (bytes, bytearray)):
                assert bytes(x) == bytes(y), (c, ra, rb)
            else:
                assert _norm(x) == _norm(y), (c, ra, rb)


def check_against_sql(spark, job, sql, folder, expected_columns=None):
    df = job(spark, folder)
    cols = df.columns
    if expected_columns is not None:
        assert cols == expected_columns
    con = duck_for(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    assert_same_rows(rows_of_spark(df), duck_rows, cols)
    return df
