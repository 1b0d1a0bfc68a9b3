"""Attach the site's weather station and the day's weather to cleaned incidents.

Spark chooses how to join: it ships a dimension to all executors where its size allows, and
shuffles otherwise, splitting skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.indicators import condition_indicators
from skyblotter.schemas import CARRIED_INCIDENT_FIELDS, FLAGS

DATE_PARTS = ("years", "months", "days")


def date_parts(df: DataFrame, date_col: str = "new_happeddate") -> DataFrame:
    """Add years, months, days (int) from a yyyy-MM-dd text date; NULL stays NULL."""
    d = F.try_to_date(F.col(date_col), "yyyy-MM-dd")
    return df.select(
        F.year(d).alias("years"), F.month(d).alias("months"), F.dayofmonth(d).alias("days"), "*"
    )


def join_stations(cleaned: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each incident with every stations row whose name equals its cityname exactly.

    A name listed n times yields n rows; incidents whose site has no station drop.
    Returns the 19 columns of the station-joined stage. With a literal site tag the
    optimizer turns the key comparison into a filter on the station side, so the join is
    planned as a broadcast of that site's few station rows.
    """
    st = stations.select(F.col("name").alias("_site"), F.col("code").alias("station_code"))
    joined = date_parts(cleaned).join(st, F.col("cityname") == F.col("_site"), "inner")
    return joined.select(*DATE_PARTS, *CARRIED_INCIDENT_FIELDS, "station_code")


def daily_weather(weather: DataFrame) -> DataFrame:
    """Daily weather keyed for the join: int date parts, renamed means, the six flags."""
    return weather.select(
        F.col("station").alias("_station"),
        F.col("year").cast("int").alias("_wy"),
        F.col("month").cast("int").alias("_wm"),
        F.col("day").cast("int").alias("_wd"),
        F.col("meantemperature").alias("mean_temperature"),
        F.col("meanvisibility").alias("mean_visibility"),
        F.col("meanwindspeed").alias("mean_windspeed"),
        *FLAGS,
    )


def join_daily_weather(with_station: DataFrame, weather: DataFrame, stations: DataFrame = None) -> DataFrame:
    """Inner join on year, month, day and station; then add the 0/1 condition indicators.

    Rows with NULL date parts or no weather row drop. A station-day present k times
    yields k rows. When ``stations`` is given, the weather is first narrowed to the
    codes listed there, which keeps that side to the stations in use.
    """
    w = daily_weather(weather)
    if stations is not None:
        codes = stations.select(F.col("code").alias("_code"))
        w = w.join(codes, F.col("_station") == F.col("_code"), "left_semi")
    cond = (
        (F.col("years") == F.col("_wy")) & (F.col("months") == F.col("_wm"))
        & (F.col("days") == F.col("_wd")) & (F.col("station_code") == F.col("_station"))
    )
    joined = with_station.join(w, cond, "inner").drop("_station", "_wy", "_wm", "_wd")
    return condition_indicators(joined)


def incidents_with_weather(cleaned: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Cleaned incidents with their station and that day's weather (35 columns)."""
    return join_daily_weather(join_stations(cleaned, stations), weather, stations)


def counts_with_weather(cleaned: DataFrame, stations: DataFrame, weather: DataFrame, *keys: str) -> DataFrame:
    """Incidents (``n``) per site, date and ``keys``, with their station and that day's weather.

    Counters of whole days need no more than this. Only counts meet the weather, so the
    incidents aren't shuffled, however large the weather history is.
    """
    counts = cleaned.where("new_happeddate is not null").groupBy("cityname", "new_happeddate", *keys).agg(F.count("*").alias("n"))
    sites = stations.select(F.col("name").alias("cityname"), F.col("code").alias("station_code"))
    return join_daily_weather(date_parts(counts).join(sites, "cityname"), weather, stations)
