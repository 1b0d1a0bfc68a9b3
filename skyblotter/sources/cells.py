"""Bulk export and import of key-value store cells.

The store keeps one row per key with ``family:qualifier`` cells holding bytes: monthly
counters as 8-byte big-endian signed integers, daily weather conditions as one byte
(nonzero meaning true). Export unpivots typed rows into cells; import keeps the latest
version of every cell and folds the cells of a key back into one typed row, in a
single partial aggregation per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_digit_strings, day_key, month_key
from skyblotter.schemas import CONDITIONS, COUNTERS, FLAGS


def long_to_bytes(c: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a BIGINT."""
    return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))


def bytes_to_long(c: Column) -> Column:
    """Decode 8 big-endian bytes as a signed BIGINT; any other length gives NULL."""
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def bool_to_byte(c: Column) -> Column:
    return F.when(c, F.unhex(F.lit("FF"))).otherwise(F.unhex(F.lit("00")))


def byte_to_bool(c: Column) -> Column:
    """True when any byte is nonzero, false when all are zero, NULL when empty or absent."""
    return F.when(F.length(c) > 0, F.hex(c).rlike("[1-9A-F]"))


def _unpivot(df: DataFrame, ids, names, family: str, encode) -> DataFrame:
    args = ", ".join(f"'{family}:{n}', {n}" for n in names)
    stacked = df.select(*ids, F.expr(f"stack({len(names)}, {args}) as (column, _v)"))
    return stacked.select(*ids, "column", encode(F.col("_v")).alias("value"))


def export_month_cells(monthly: DataFrame) -> DataFrame:
    """Eight cells per month: row key '20011', column 'crime:<counter>', 8-byte value."""
    keyed = monthly.select(month_key("years", "months").alias("row_key"), *COUNTERS)
    return _unpivot(keyed, ["row_key"], COUNTERS, "crime", long_to_bytes)


def export_weather_cells(latest: DataFrame) -> DataFrame:
    """Seven one-byte cells per date; colliding keys stay apart by ``event_date``."""
    keyed = latest.select("event_date", day_key("event_date").alias("row_key"), *CONDITIONS)
    return _unpivot(keyed, ["event_date", "row_key"], CONDITIONS, "weather", bool_to_byte)


def latest_cells(cells: DataFrame, table_name: str, family: str, names) -> DataFrame:
    """Per row key: the latest-version value of each ``family:name`` cell and whether it exists."""
    rows = cells.where(F.col("table_name") == table_name)
    aggs = []
    for n in names:
        is_it = F.col("column") == f"{family}:{n}"
        aggs += [
            F.max_by(F.col("value"), F.when(is_it, F.col("version_ts"))).alias(f"{n}__v"),
            F.count_if(is_it).alias(f"{n}__n"),
        ]
    return rows.groupBy("row_key").agg(*aggs)


def import_month_cells(cells: DataFrame) -> DataFrame:
    """Typed monthly counters from a cell dump: absent cell 0, malformed value NULL."""
    latest = latest_cells(cells, "month_counters", "crime", COUNTERS)
    return latest.select(
        "row_key",
        F.substring("row_key", 1, 4).try_cast("int").alias("years"),
        F.expr("substring(row_key, 5)").try_cast("int").alias("months"),
        *[
            F.when(F.col(f"{n}__n") == 0, F.lit(0).cast("long"))
            .otherwise(bytes_to_long(F.col(f"{n}__v"))).alias(n)
            for n in COUNTERS
        ],
    )


def import_weather_cells(cells: DataFrame) -> DataFrame:
    """Typed weather conditions per row key, with clear recomputed from the six flags."""
    latest = latest_cells(cells, "day_weather", "weather", CONDITIONS)
    flags = [c for c in CONDITIONS if c != "clear"]
    typed = latest.select("row_key", *[byte_to_bool(F.col(f"{n}__v")).alias(n) for n in CONDITIONS])
    any_true = F.greatest(*[F.coalesce(F.col(f), F.lit(False)) for f in flags])
    return typed.withColumn("clear_derived", ~any_true)


def stored_weather(cells: DataFrame) -> DataFrame:
    """Weather of a cell dump per date, in the form of the latest live weather.

    An unpadded key can stand for several dates, such as January 11 and November 1, and its
    weather holds for each of them. Missing flags are false. ``seq`` is below any message's.
    """
    key = F.col("row_key")
    dates = F.array(*[
        date_from_digit_strings(F.substr(key, F.lit(1), F.lit(y)), F.substr(key, F.lit(y + 1), F.lit(m)), F.substr(key, F.lit(y + m + 1)))
        for y in (1, 2, 3, 4) for m in (1, 2)])
    dated = import_weather_cells(cells).withColumn("event_date", F.explode(F.array_distinct(dates)))
    return dated.where(day_key("event_date") == key).select(
        "event_date", F.lit(-1).cast("long").alias("seq"), *[F.coalesce(f, F.lit(False)).alias(f) for f in FLAGS],
        F.col("clear_derived").alias("clear"))
