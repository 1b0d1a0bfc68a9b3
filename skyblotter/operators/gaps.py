"""Complete the daily weather history: a day that a station misses is taken from the nearest one that has it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.operators.nearest import cube, cubes_beside, located, separation
from skyblotter.schemas import FLAGS
from skyblotter.session import checkpointed

NOT_MEASURED = 999.9  # stands for a missing visibility

# How far to look for a station, as a part of the earth's radius: 100 km first, the whole earth last.
REACHES = tuple(4.0 / 4 ** k for k in (4, 3, 2, 1, 0))


def dated(weather: DataFrame) -> DataFrame:
    """The weather rows of real dates, with their ``date``."""
    text = F.format_string("%04d-%02d-%02d", *[F.col(c).cast("int") for c in ("year", "month", "day")])
    return weather.withColumn("date", F.try_to_date(text, "yyyy-MM-dd")).where("station is not null and date is not null")


def observed_days(rows: DataFrame) -> DataFrame:
    """One row per station and date on which at least one flag is known.

    A flag is true if any row of the day has it true. Means are averaged over the rows, without
    missing values.
    """
    visibility = F.when(F.col("meanvisibility") != NOT_MEASURED, F.col("meanvisibility"))
    return rows.groupBy("station", "date").agg(
        F.avg("meantemperature").alias("meantemperature"), F.avg(visibility).alias("meanvisibility"),
        F.avg("meanwindspeed").alias("meanwindspeed"), *[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in FLAGS],
        F.bool_or(F.coalesce(*FLAGS).isNotNull()).alias("known"),
    ).where("known").drop("known")


def neighbours(stations: DataFrame, positions: DataFrame, reach: float) -> DataFrame:
    """Pairs of ``station`` and ``source`` with their ``separation``; at least all pairs within ``reach``."""
    sides = cube(F.lit(reach))
    asking = positions.join(stations, F.col("code") == F.col("station"), "left_semi").withColumns(sides)
    asked = cubes_beside(positions.withColumns(sides)).select(
        "x", "y", "z", F.col("code").alias("source"), F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"))
    return asking.join(asked, ["x", "y", "z"]).where("code != source").groupBy(F.col("code").alias("station"), "source").agg(
        F.min(separation()).alias("separation"))


def nearest_with_day(gaps: DataFrame, known: DataFrame, stations: DataFrame) -> DataFrame:
    """``source`` for each ``station`` and ``date`` of ``gaps``: the nearest station with that date in ``known``.

    Among equally near ones the smallest code wins. Gaps that no station can fill are left out.
    Each step looks four times as far as the one before, and only for what is still missing,
    so that few stations are ever compared with distant ones.
    """
    positions = checkpointed(located(stations))
    codes = positions.select(F.col("code").alias("station")).distinct()
    having = known.join(codes, "station", "left_semi").select(F.col("station").alias("source"), "date")
    missing = gaps.join(codes, "station", "left_semi").join(having.select("date").distinct(), "date", "left_semi")
    found = []
    for reach in REACHES:
        near = neighbours(missing.select("station").distinct(), positions, reach)
        nearest = missing.join(near, "station").join(having, ["source", "date"]).groupBy("station", "date").agg(
            F.min(F.struct("separation", "source")).alias("nearest"))
        # Anything nearer than ``reach`` has been compared, so a station within it is the nearest.
        certain = F.coalesce(4 * F.col("nearest.separation") <= reach ** 2, F.lit(False))
        step = checkpointed(missing.join(nearest, ["station", "date"], "left").withColumn("certain", certain))
        found.append(step.where("certain").select("station", "date", "nearest.source"))
        missing = step.where("not certain").select("station", "date")
        if missing.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def complete_history(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last date, in the columns of the weather history.

    ``source_station`` tells whose weather it is: the station's own where it has any flag for the
    day, else the nearest station's that has. Filled days never serve as a source. Where nobody
    has the day, or the station's position is unknown, flags and means are NULL.
    """
    rows = dated(weather)
    known = checkpointed(observed_days(rows))
    calendar = rows.groupBy("station").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "station", F.explode(F.sequence("first", "last")).alias("date"))
    gaps = checkpointed(calendar.join(known, ["station", "date"], "left_anti"))
    sources = nearest_with_day(gaps, known, stations)
    filled = gaps.join(sources, ["station", "date"], "left").join(known.withColumnRenamed("station", "source"), ["source", "date"], "left")
    every = known.withColumn("source", F.col("station")).unionByName(filled)
    return every.select(
        "station", F.year("date").cast("smallint").alias("year"), F.month("date").cast("tinyint").alias("month"),
        F.dayofmonth("date").cast("tinyint").alias("day"), "meantemperature", "meanvisibility", "meanwindspeed", *FLAGS,
        F.col("source").alias("source_station"))
