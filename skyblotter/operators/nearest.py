"""Count incidents under the weather of the station nearest to each of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.indicators import any_flag
from skyblotter.schemas import FLAGS

# Places are points on a sphere of radius 1, parted into cubes of LARGEST / 2**k. The largest cube
# holds the whole sphere, the smallest ones are 3 km wide on the earth.
LARGEST, HALVINGS = 4.0, 13


def in_range(latitude: Column, longitude: Column) -> Column:
    """Whether the coordinates are those of a place."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def cube(size: Column) -> dict[str, Column]:
    """``x``, ``y`` and ``z`` of the cube of this size that a row's place lies in."""
    north, east = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    return {name: F.floor((c + 1) / size) for name, c in point.items()}


def cubes_beside(cubes: DataFrame) -> DataFrame:
    """Each row once for its own cube and once for each of the 26 that touch it."""
    for axis in ("x", "y", "z"):
        cubes = cubes.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    return cubes


def _cubes(rows: DataFrame, times: int = 1) -> DataFrame:
    """Each row with every ``k`` and the cube (``x``, ``y``, ``z``) of so many times its size that the place lies in."""
    every = rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS))))
    return every.withColumns(cube(F.lit(times * LARGEST) / F.pow(F.lit(2.0), F.col("k"))))


def separation() -> Column:
    """Grows with the great-circle distance of a place and a station (the haversine of their angle)."""
    north, east = (F.sin(F.radians(F.col(c) - F.col(f"station_{c}")) / 2) for c in ("latitude", "longitude"))
    return north * north + F.cos(F.radians("latitude")) * F.cos(F.radians("station_latitude")) * east * east


def located(stations: DataFrame) -> DataFrame:
    """Each position of each station code, as far as it is valid."""
    return stations.where(in_range(F.col("latitude"), F.col("longitude"))).select("code", "latitude", "longitude").distinct()


def nearest_station(places: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_code``, the station closest to each row's ``latitude`` and ``longitude``.

    Among equally close stations, the smallest code wins. Stations without valid coordinates
    are left out; without any station there are no rows.

    The smallest cube around a place that has a station bounds how far the nearest one can be. It
    then lies in a cube of double size around the place, or in one beside it, so only the
    stations there are compared.
    """
    known = located(stations)
    points, keys = places.select("latitude", "longitude").distinct(), ["k", "x", "y", "z"]
    smallest = _cubes(points).join(_cubes(known).select(keys).distinct(), keys).groupBy("latitude", "longitude").agg(F.max("k").alias("own"))
    doubled = _cubes(smallest, 2).where("k = own")
    around = cubes_beside(_cubes(known, 2)).withColumnsRenamed({"latitude": "station_latitude", "longitude": "station_longitude"})
    closest = doubled.join(around, keys).groupBy("latitude", "longitude").agg(
        F.min(F.struct(separation().alias("separation"), "code")).alias("closest"))
    return places.join(closest, ["latitude", "longitude"]).withColumn("station_code", F.col("closest.code")).drop("closest")


def nearest_station_monthly_counts(cleaned: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Monthly condition counters per station, each incident under its nearest station's weather.

    Incidents need a date and plain decimal coordinates. They are counted per place and date
    first, so only these counts are compared with the stations and joined to the weather. An
    incident counts once for each weather row of its station and date, and never moves on to
    another station.
    """
    decimal = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
    number = {c: F.when(F.col(c).rlike(decimal), F.col(c).try_cast("double")).alias(c) for c in ("latitude", "longitude")}
    places = (
        cleaned.where("new_happeddate is not null").select("new_happeddate", *number.values())
        .where(in_range(F.col("latitude"), F.col("longitude")))
        .groupBy("new_happeddate", "latitude", "longitude").agg(F.count("*").alias("n"))
    )
    daily = nearest_station(places, stations).groupBy("station_code", "new_happeddate").agg(F.sum("n").alias("n"))
    day = F.format_string("%04d-%02d-%02d", F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    observed = weather.select(
        F.col("station").alias("station_code"), day.alias("new_happeddate"), F.col("year").cast("int").alias("years"),
        F.col("month").cast("int").alias("months"), *FLAGS)
    return daily.join(observed, ["station_code", "new_happeddate"]).groupBy("station_code", "years", "months").agg(
        F.sum("n").alias("total_crime"),
        *[F.sum(F.when(F.col(f), F.col("n")).otherwise(0)).alias(f"{f}_total") for f in FLAGS],
        F.sum(F.when(~any_flag(), F.col("n")).otherwise(0)).alias("clear_total"),
    )
