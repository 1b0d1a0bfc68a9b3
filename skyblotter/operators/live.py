"""Live-layer operators shared by the streaming job and its batch replays.

Arrival order is the ``seq`` of a message; seqs of both topics are comparable. A weather
report is current for a date from its own seq until the next valid report for that date.
An incident takes the report current at its arrival (largest earlier seq for its date),
so later reports never change an earlier outcome.

Incidents and reports of a date are put in order within short stretches of ``seq``, so a date
that most messages name is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.messages import INCIDENT, WEATHER, decode_messages
from skyblotter.operators.ordered import BUCKET_WIDTH, highest_before, last_before
from skyblotter.operators.summary import condition_totals
from skyblotter.functions.dates import day_key
from skyblotter.schemas import FLAGS

VERSION_COLUMNS = ("event_date", "seq", *FLAGS, "clear")
INTAKE_COLUMNS = ("seq", "kind", "arrival_ts", "value", "valid", "reason", "event_date", *FLAGS, "clear")


def decode_topics(crime: DataFrame, weather: DataFrame) -> DataFrame:
    """Both topics decoded into one table of messages with validity and parsed fields."""
    c = decode_messages(crime, INCIDENT).select(*INTAKE_COLUMNS)
    w = decode_messages(weather, WEATHER).select(*INTAKE_COLUMNS)
    return c.unionByName(w)


def weather_versions(intake: DataFrame) -> DataFrame:
    """Valid weather reports: one version per message."""
    return intake.where((F.col("kind") == WEATHER) & F.col("valid")).select(*VERSION_COLUMNS)


def latest_weather(versions: DataFrame) -> DataFrame:
    """Per date, the version with the largest seq (all seven values replaced together).

    A partial aggregation: each task keeps one candidate per date before the shuffle.
    """
    latest = versions.groupBy("event_date").agg(
        F.max_by(F.struct(*[c for c in VERSION_COLUMNS if c != "event_date"]), F.col("seq")).alias("_v")
    )
    return latest.select("event_date", *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS if c != "event_date"])


def version_ranges(versions: DataFrame) -> DataFrame:
    """Each version with ``next_seq``, the seq of the next valid report for its date."""
    backwards = versions.withColumn("_order", -F.col("seq"))
    return last_before(backwards, ["event_date"], "_order", "seq").withColumnRenamed("before", "next_seq").drop("_order")


def assign_weather(incidents: DataFrame, versions: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Give every incident message a status and the weather current at its arrival.

    ``incidents`` are intake rows of kind incident; ``versions`` the weather versions
    visible to them (earlier state plus the reports of the same batch). Returns seq,
    arrival_ts, status ('counted', 'no_weather', 'rejected'), event_date, weather_seq and
    the six flags and clear of that report.
    """
    report = F.struct("seq", *FLAGS, "clear").alias("report")
    messages = incidents.select("seq", "arrival_ts", "valid", "event_date")
    rejected = messages.where(~F.col("valid"))
    reports = versions.select("seq", "event_date", report)
    both = messages.where("valid").unionByName(reports, allowMissingColumns=True)
    accepted = last_before(both, ["event_date"], "seq", "report", bucket_width).where(F.col("report").isNull())
    rows = accepted.drop("report").unionByName(rejected.withColumn("before", F.lit(None).cast(accepted.schema["before"].dataType)))
    status = (
        F.when(~F.col("valid"), F.lit("rejected"))
        .when(F.col("before").isNotNull(), F.lit("counted"))
        .otherwise(F.lit("no_weather"))
    )
    return rows.select(
        "seq", "arrival_ts", status.alias("status"), "event_date", F.col("before.seq").alias("weather_seq"),
        *[F.col(f"before.{c}").alias(c) for c in (*FLAGS, "clear")],
    )


def counted_indicators(outcomes: DataFrame) -> DataFrame:
    """Counted incidents with the 0/1 indicators of their report's conditions."""
    return outcomes.where(F.col("status") == "counted").select(
        "event_date", "arrival_ts",
        *[F.when(F.col(f), 1).otherwise(0).alias(f"{f}_delay") for f in FLAGS],
        F.when(F.col("clear"), 1).otherwise(0).alias("clear_delay"),
    )


def live_counters(outcomes: DataFrame) -> DataFrame:
    """Monthly counters of counted incidents under the flags of their report."""
    months = [F.year("event_date").alias("years"), F.month("event_date").alias("months")]
    return condition_totals(counted_indicators(outcomes), months)


def hourly_counters(outcomes: DataFrame) -> DataFrame:
    """The same counters per hour of arrival, as stored and in no time zone."""
    past_hour = "make_dt_interval(0, 0, minute(arrival_ts), extract(SECOND FROM arrival_ts))"
    return condition_totals(counted_indicators(outcomes), [F.expr(f"arrival_ts - {past_hour}").alias("window_start")])


def daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Counted and no-weather incident messages per incident date."""
    rows = outcomes.where(F.col("status").isin("counted", "no_weather"))
    return rows.groupBy("event_date").agg(
        F.count_if(F.col("status") == "counted").alias("counted"),
        F.count_if(F.col("status") == "no_weather").alias("no_weather"),
    )


def status_counts_by_arrival_day(outcomes: DataFrame) -> DataFrame:
    """Incident messages per arrival day and status."""
    return outcomes.groupBy(F.to_date("arrival_ts").alias("arrival_day"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def reclassified_incidents(outcomes: DataFrame, latest: DataFrame) -> DataFrame:
    """Counted incidents whose report was later replaced by one with different flags."""
    final = latest.select(
        F.col("event_date").alias("_d"), F.col("seq").alias("final_seq"),
        *[F.col(f).alias(f"_f_{f}") for f in FLAGS],
    )
    counted = outcomes.where(F.col("status") == "counted")
    j = counted.join(final, F.col("event_date") == F.col("_d"))
    differs = None
    for f in FLAGS:
        d = ~F.col(f).eqNullSafe(F.col(f"_f_{f}"))
        differs = d if differs is None else differs | d
    return j.where((F.col("weather_seq") != F.col("final_seq")) & differs).select(
        "seq", "event_date", F.col("weather_seq").alias("counted_seq"), "final_seq"
    )


def lag_bands(intake: DataFrame) -> DataFrame:
    """Accepted incident messages per band of days between incident and arrival."""
    rows = intake.where((F.col("kind") == INCIDENT) & F.col("valid"))
    lag = F.datediff(F.to_date("arrival_ts"), F.col("event_date"))
    band = (
        F.when(lag < 0, "future").when(lag == 0, "same_day").when(lag <= 3, "1_3")
        .when(lag <= 30, "4_30").when(lag <= 365, "31_365").otherwise("over_365")
    )
    return rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("messages"))


def day_key_collisions(latest: DataFrame) -> DataFrame:
    """Store row keys (unpadded year, month, day) shared by two or more dates."""
    g = latest.groupBy(day_key("event_date").alias("row_key")).agg(
        F.count(F.lit(1)).alias("dates"), F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return g.where(F.col("dates") >= 2)


def possible_resends(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Messages repeating a byte-identical earlier payload that arrived shortly before, with the last such one.

    Nearly always that is the last copy before the message. Only where this one is too old, though
    an earlier one isn't, since messages came out of order, are the earlier copies searched.
    """
    earliest = F.col("arrival_ts") - F.expr(f"INTERVAL {within_seconds} SECONDS")
    sent = messages.where(F.col("value").isNotNull()).select(
        "seq", "value", "arrival_ts", F.struct("seq", "arrival_ts").alias("sent"))
    copies = last_before(sent, ["value"], "seq", "sent").withColumnRenamed("before", "last").drop("sent")
    copies = highest_before(copies, ["value"], "seq", F.col("arrival_ts")).where(F.col("before") >= earliest)
    is_recent = F.col("last.arrival_ts") >= earliest
    older = sent.select("value", F.col("seq").alias("prior_seq"), F.col("arrival_ts").alias("prior_ts"))
    searched = copies.where(~is_recent).join(older, "value").where(
        (F.col("prior_seq") < F.col("seq")) & (F.col("prior_ts") >= earliest)).groupBy("seq").agg(F.max("prior_seq").alias("prior_seq"))
    return copies.where(is_recent).select("seq", F.col("last.seq").alias("prior_seq")).union(searched)
