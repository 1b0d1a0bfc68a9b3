"""Station observations: the daily history made from them, and incidents under the weather of their hour.

An observation may be sent again or corrected. Of those with the same time, the one received last
counts. Its indicators are six digits, 1 for seen, in the order of FLAGS.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.dates import parse_export_date
from skyblotter.operators.ordered import last_before
from skyblotter.schemas import CONDITIONS, FLAGS

INDICATORS = r"^[01]{6}\z"
NOT_MEASURED = {"temperature": 9999.9, "visibility": 999.9, "windspeed": 999.9}

# MM/dd/yyyy hh:mm:ss AM or PM after optional spaces, and nothing else.
EXPORT_TIME = r"^ *[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) ([AP]M)\z"

HOUR = 3_600_000_000  # in microseconds
LONGEST = 3 * HOUR  # a reading says nothing about later times
MONTH = 31 * 24 * HOUR


def received_last(observations: DataFrame, *keys: str) -> DataFrame:
    """The observation with the largest ``obs_id`` for each combination of keys."""
    columns = [c for c in observations.columns if c not in keys]
    newest = observations.groupBy(*keys).agg(F.max_by(F.struct(*columns), "obs_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def flag_columns(indicators: Column) -> dict[str, Column]:
    """The six flags, NULL where the indicators are missing or cut short."""
    return {f: F.when(indicators.rlike(INDICATORS), F.substring(indicators, i + 1, 1) == "1") for i, f in enumerate(FLAGS)}


def daily_history(observations: DataFrame) -> DataFrame:
    """One row per station and day, with the columns that the weather join reads.

    Means leave out what wasn't measured. A flag is true if any observation of the day has seen it,
    false if none has, and NULL if none tells.
    """
    rows = received_last(observations, "station", "observed_at").withColumns(flag_columns(F.col("indicators")))
    means = {f"mean{c}": F.avg(F.when(F.col(c) != missing, F.col(c))) for c, missing in NOT_MEASURED.items()}
    day = F.to_date("observed_at")
    return rows.groupBy(
        "station", F.year(day).cast("smallint").alias("year"), F.month(day).cast("tinyint").alias("month"),
        F.dayofmonth(day).cast("tinyint").alias("day"),
    ).agg(*[m.alias(name) for name, m in means.items()], *[F.bool_or(f).alias(f) for f in FLAGS])


def incident_times(incidents: DataFrame) -> DataFrame:
    """``at``, the microseconds from 1970 to each incident as its clock showed, for those with an exact time."""
    text = F.col("happeddate")
    hour, minute, second = (F.regexp_extract(text, EXPORT_TIME, i).try_cast("long") for i in (1, 2, 3))
    afternoon = F.when(F.regexp_extract(text, EXPORT_TIME, 4) == "PM", 12).otherwise(0)
    days = F.datediff(parse_export_date(text), F.lit("1970-01-01").cast("date"))
    at = (((days * 24 + hour % 12 + afternoon) * 60 + minute) * 60 + second) * 1_000_000
    return incidents.where(text.rlike(EXPORT_TIME)).select(at.alias("at")).where("at is not null")


def incident_rates(incidents: DataFrame, observations: DataFrame) -> DataFrame:
    """Incidents per hour of each condition, by year and month of the readings.

    All observations with whole indicators form one series. Each holds until the next one, three
    hours at most. An incident counts under every condition of the reading that holds at its time.
    """
    told = received_last(observations.where(F.col("indicators").rlike(INDICATORS)), "observed_at")
    flags = flag_columns(F.col("indicators"))
    flags["clear"] = F.col("indicators") == "000000"
    readings = told.select(
        F.lit(0).alias("series"), F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', observed_at)").alias("from"),
        F.year("observed_at").alias("years"), F.month("observed_at").alias("months"),
        F.filter(F.array(*[F.when(flags[c], c) for c in CONDITIONS]), lambda c: c.isNotNull()).alias("conditions"))
    back = readings.withColumn("back", -F.col("from"))
    until = F.least(F.col("from") + LONGEST, "before")
    readings = last_before(back, ["series"], "back", "from", MONTH).withColumn("until", until).drop("before", "back")

    # A reading holds from its own time on, so it comes before incidents of the same microsecond.
    held = readings.select("series", (F.col("from") * 2).alias("order"), F.struct("until", "years", "months", "conditions").alias("reading"))
    counted = incident_times(incidents).groupBy("at").agg(F.count("*").alias("n"))
    both = held.unionByName(counted.select(F.lit(0).alias("series"), (F.col("at") * 2 + 1).alias("order"), "at", "n"), allowMissingColumns=True)
    under = last_before(both, ["series"], "order", "reading", 2 * MONTH).where("at < before.until").select("before.*", "n")

    hours = readings.select("years", "months", "conditions", (F.col("until") - F.col("from")).alias("time"), F.lit(0).alias("n"))
    every = hours.unionByName(under.select("years", "months", "conditions", F.lit(0).alias("time"), "n"))
    return every.withColumn("condition", F.explode("conditions")).groupBy("years", "months", "condition").agg(
        (F.sum("time") / HOUR).alias("hours"), F.sum("n").alias("incidents")
    ).withColumn("rate", F.col("incidents") / F.col("hours"))
