"""Model and history-building jobs over one input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_parts
from skyblotter.operators.analytics import daily_condition_counts, site_weather
from skyblotter.operators.model import day_weather_features, daily_feature_rows, fit_and_predict
from skyblotter.plans.inputs import Inputs
from skyblotter.plans.jobs import weather_counted
from skyblotter.schemas import FLAGS
from skyblotter.session import job_root
from skyblotter.sources.tables import overwrite_table


def daily_count_weather_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of daily incident counts from weather and calendar."""
    i = Inputs(spark, source_dir)
    daily = daily_condition_counts(weather_counted(spark, source_dir))
    features = day_weather_features(site_weather(i.weather_summary(), i.stations()))
    path = f"{job_root(spark, 'daily_count_weather_model', source_dir)}/daily_features"
    rows = overwrite_table(daily_feature_rows(daily, features), path, "parquet")
    return fit_and_predict(rows)


def build_weather_history(observations: DataFrame) -> DataFrame:
    """Daily per-station history from observation rows.

    Exact repeats collapse into one row with ``copies``; station-days issued with
    different values keep every distinct version, flagged ``conflicting``, so nothing is
    silently chosen. Visibility 999.9 (not measured) becomes NULL; rows whose parts do
    not form a real date are kept with a NULL ``obs_date``.
    """
    keys = ["station", "year", "month", "day"]
    values = ["meantemperature", "meanvisibility", "meanwindspeed", *FLAGS]
    versions = observations.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("copies"))
    per_day = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    j = versions.join(per_day, keys)
    return j.select(
        "station",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")).alias("obs_date"),
        "meantemperature",
        F.when(F.col("meanvisibility") != 999.9, F.col("meanvisibility")).alias("meanvisibility"),
        "meanwindspeed", *FLAGS,
        F.col("copies").cast("long").alias("copies"),
        (F.col("_versions") > 1).alias("conflicting"),
    )


def ingest_daily_weather_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the per-station daily history, partitioned by year, and return it."""
    path = f"{job_root(spark, 'ingest_daily_weather_history', source_dir)}/weather_history"
    history = build_weather_history(Inputs(spark, source_dir).weather_summary())
    return overwrite_table(history, path, "parquet", partition_by=["year"])
