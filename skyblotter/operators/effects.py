"""How weather changes the number of incidents, with the season taken out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.operators.analytics import site_weather, weather_day_conditions
from skyblotter.schemas import CONDITIONS, DEFAULT_SITE


def weather_effect_by_type(cleaned: DataFrame, weather: DataFrame, stations: DataFrame,
                           site: str = DEFAULT_SITE) -> DataFrame:
    """Incidents per offence type and condition, and their daily rate against other days' (``rate_ratio``).

    Days with and without a condition are compared within one month of one year only, and
    the months are weighted as in a Mantel-Haenszel rate ratio. Incidents are counted per type
    and day before they meet the weather. The ratio is NULL where nothing can be compared.
    """
    month = F.trunc("event_date", "month").alias("month")
    days = weather_day_conditions(site_weather(weather, stations, site)).where("event_date is not null")
    months = days.groupBy(month).agg(F.count("*").alias("days"), *[F.count_if(c).alias(f"{c}_days") for c in CONDITIONS])
    per_day = cleaned.groupBy("primarytype", F.try_to_date("new_happeddate", "yyyy-MM-dd").alias("event_date")).agg(
        F.count("*").alias("n"))
    per_month = per_day.join(days, "event_date").groupBy("primarytype", month).agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in CONDITIONS])
    stacked = ", ".join(f"'{c}', {c}, {c}_days" for c in CONDITIONS)
    rows = per_month.join(months, "month").select(
        "primarytype", "n", "days", F.expr(f"stack({len(CONDITIONS)}, {stacked}) as (condition, found, found_days)"))
    return rows.groupBy("primarytype", "condition").agg(
        F.sum("found").alias("incidents"),
        F.expr("try_divide(sum(found * (days - found_days) / days), sum((n - found) * found_days / days))").alias("rate_ratio"),
    )
