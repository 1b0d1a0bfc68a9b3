"""Additive condition counters and their merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.schemas import COUNTERS, FLAGS


def incidents_per_row(df: DataFrame) -> Column:
    """How many incidents a row stands for: its column ``n``, or one if there is no such column."""
    return F.col("n") if "n" in df.columns else F.lit(1)


def condition_totals(df: DataFrame, keys) -> DataFrame:
    """Per key: incidents and the seven indicator sums, in one pass.

    Works on any table with the ``<condition>_delay`` indicators, of single incidents or of
    counts. The aggregation is partial before the shuffle, so only one small row per key and
    task moves.
    """
    n = incidents_per_row(df)
    return df.groupBy(*keys).agg(
        F.sum(n).alias("total_crime"), *[F.sum(F.col(f"{c}_delay") * n).alias(f"{c}_total") for c in (*FLAGS, "clear")])


def monthly_condition_counts(with_weather: DataFrame) -> DataFrame:
    """Per (years, months): total_crime and the seven condition counters."""
    return condition_totals(with_weather, ["years", "months"])


def restated_counters(outcomes: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly counters of all accepted live incidents under their date's latest weather.

    ``recovered`` counts those that had no weather yet when they arrived.
    """
    per_day = outcomes.where("status <> 'rejected'").groupBy("event_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "no_weather").alias("early"))
    return per_day.join(latest, "event_date").groupBy(
        F.year("event_date").alias("years"), F.month("event_date").alias("months")
    ).agg(
        F.sum("n").alias("total_crime"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"{c}_total") for c in (*FLAGS, "clear")],
        F.sum("early").alias("recovered"),
    )


def merge_counters(base: DataFrame, live: DataFrame, keys=("years", "months")) -> DataFrame:
    """Counters of either side summed per key, a missing side counting as zero.

    A stored counter that is NULL, because its value could not be read, stays NULL.
    """
    cols = [*keys, *COUNTERS]
    both = base.select(*cols).unionByName(live.select(*cols))
    return both.groupBy(*keys).agg(
        *[F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).cast("long").alias(c) for c in COUNTERS]
    )
