"""Live-layer and serving jobs over one input folder.

The stream jobs share one live-layer deployment per input folder and application: the
first job to run processes both topics to the end (an ``availableNow`` trigger) and the
others resume from the same checkpoint, finding nothing new, and read its tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.functions.messages import INCIDENT, decode_messages
from skyblotter.functions.shares import condition_shares as shares_of
from skyblotter.functions.shares import format_share_report
from skyblotter.operators import live as L
from skyblotter.operators.summary import merge_counters, restated_counters
from skyblotter.plans.batch import to_serving_rows
from skyblotter.plans.file_counts import FileCounts
from skyblotter.plans.inputs import Inputs
from skyblotter.schemas import COUNTERS, FLAGS
from skyblotter.session import job_root
from skyblotter.sources import cells as C
from skyblotter.sources.serving import publish_monthly
from skyblotter.sources.tables import overwrite_table
from skyblotter.sources.topics import read_topic_stream
from skyblotter.streaming.live import LiveLayer
from skyblotter.streaming.served import ServedCounters


def live_layer(spark: SparkSession, source_dir: str) -> LiveLayer:
    """Run (or resume) the live layer over the folder's two topics and return it."""
    i = Inputs(spark, source_dir)
    layer = LiveLayer(spark, job_root(spark, "live", source_dir))
    layer.run_available(i.stream_path("crime_topic"), i.stream_path("weather_topic"))
    return layer


def stream_report_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message of both topics decoded, with validity, date and flags."""
    intake = live_layer(spark, source_dir).intake()
    return intake.select("seq", "kind", "valid", "event_date", *FLAGS, "clear")


def message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid messages of both topics with the reason and the raw value."""
    return live_layer(spark, source_dir).quarantine().select("seq", "kind", "reason", "value")


def stream_latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid weather report per date."""
    return live_layer(spark, source_dir).latest()


def lookup_day_weather(spark: SparkSession, source_dir: str, date: str = "2001-01-01") -> DataFrame:
    """One date's current weather, or no rows."""
    return live_layer(spark, source_dir).latest().where(F.col("event_date") == F.lit(date).cast("date"))


def weather_version_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid report with the seq range in which it was current."""
    versions = live_layer(spark, source_dir).versions().drop("batch_id")
    return L.version_ranges(versions).select("event_date", "seq", "next_seq", *FLAGS, "clear")


def stream_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status per incident message."""
    return live_layer(spark, source_dir).outcomes().select("seq", "status", "event_date", "weather_seq")


def stream_monthly_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live monthly counters summed over all batches."""
    return live_layer(spark, source_dir).counters()


def live_window_condition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted live incidents per hour of arrival, in total and per condition."""
    return L.hourly_counters(live_layer(spark, source_dir).outcomes())


def stream_condition_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition shares of the live-only counters."""
    return shares_of(live_layer(spark, source_dir).counters())


def live_daily_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted and no-weather incident messages per incident date."""
    return L.daily_outcomes(live_layer(spark, source_dir).outcomes())


def status_counts_by_arrival_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident messages per arrival day and status."""
    return L.status_counts_by_arrival_day(live_layer(spark, source_dir).outcomes())


def weather_reclassified_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted incidents whose weather was later replaced with different flags."""
    layer = live_layer(spark, source_dir)
    return L.reclassified_incidents(layer.outcomes(), layer.latest())


def restate_live_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live incidents counted again under each date's final weather.

    Each month's corrections, restated minus live counters, are stored beside the result.
    """
    layer = live_layer(spark, source_dir)
    root = job_root(spark, "restate_live_counters", source_dir)
    restated = overwrite_table(restated_counters(layer.outcomes(), layer.latest()), f"{root}/restated", "parquet")
    counted = layer.counters().select("years", "months", *[(-F.col(c)).alias(c) for c in COUNTERS])
    merge_counters(restated, counted).write.mode("overwrite").parquet(f"{root}/corrections")
    return restated


def day_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpadded day keys shared by two or more live weather dates."""
    return L.day_key_collisions(live_layer(spark, source_dir).latest())


def export_weather_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest weather per date as one-byte store cells."""
    return C.export_weather_cells(live_layer(spark, source_dir).latest())


def late_report_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted incident messages per band of reporting delay."""
    return L.lag_bands(decode_messages(Inputs(spark, source_dir).crime_topic(), INCIDENT))


def possible_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident messages repeating an identical payload sent within ten minutes."""
    return L.possible_resends(Inputs(spark, source_dir).crime_topic())


# -- serving: batch plus live -------------------------------------------------------------

def served(spark: SparkSession, source_dir: str) -> ServedCounters:
    """The folder's served counters, with a new base if its batch files have changed."""
    counters, counts = ServedCounters(live_layer(spark, source_dir)), FileCounts(spark, source_dir)
    now, version = counters.current(), counts.version()
    if now is None or now.source != version:
        counters.replace(to_serving_rows(counts.read()), version)
    return counters


def _by_month(rows: DataFrame, *columns: str) -> DataFrame:
    """Served rows with year and month as numbers."""
    return rows.select(F.substring("yearsmonth", 1, 4).cast("int").alias("years"),
                       F.expr("substring(yearsmonth, 5)").cast("int").alias("months"), *columns, *COUNTERS)


def merged_monthly_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Served counters: batch counts plus live increments per month."""
    return _by_month(served(spark, source_dir).read())


def condition_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each served month's condition shares."""
    return shares_of(merged_monthly_counters(spark, source_dir))


def share_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formatted share report of every served month."""
    return format_share_report(merged_monthly_counters(spark, source_dir))


def month_share_lookup(spark: SparkSession, source_dir: str, year: int = 2020, month: int = 7) -> DataFrame:
    """One month's formatted shares from the served counters, or no rows."""
    month_rows = served(spark, source_dir).read().where(F.col("yearsmonth") == f"{int(year)}{int(month)}")
    return format_share_report(_by_month(month_rows), with_total=True)


def compact_live_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold every complete live batch into the served base; ``through_batch`` is the last one in it.

    Later batches stay as they are, and compacting again without new ones changes nothing.
    """
    counters = served(spark, source_dir)
    row = counters.compact()
    base = spark.read.parquet(row.path).withColumn("through_batch", F.lit(row.through_batch).cast("long"))
    return _by_month(base, "through_batch")


def served_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What readers get after compaction: the new base plus the live batches after it."""
    counters = served(spark, source_dir)
    counters.compact()
    return _by_month(counters.read())


def republish_year(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Republish one year of batch counts over the served counters."""
    serving = f"{job_root(spark, 'republish_year', source_dir)}/serving"
    publish_monthly(served(spark, source_dir).read(), serving, replace_all=True)
    batch_year = FileCounts(spark, source_dir).read().where(F.col("years") == int(year))
    return _by_month(publish_monthly(to_serving_rows(batch_year), serving))


def resume_from_store_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Go on counting from the dumped key-value stores, and serve stored plus new counts per month.

    The first run loads the dump. It covers all messages up to its latest cell, so only later
    ones are read. Further runs, also in a new application of the same deployment, load nothing
    again: they read the messages that have come since.
    """
    layer = LiveLayer(spark, job_root(spark, "resume_from_store_dump", source_dir))
    counters, inputs = ServedCounters(layer), Inputs(spark, source_dir)
    if counters.current() is None:
        cells = inputs.store_cells()
        covered = cells.agg(F.max("version_ts").cast("string")).first()[0]
        layer.seed(C.stored_weather(cells))
        counters.replace(C.import_month_cells(cells).withColumnRenamed("row_key", "yearsmonth"), covered or "")
    covered = F.lit(counters.current().source or None).cast("timestamp_ntz")
    layer.run_available(*[
        read_topic_stream(spark, inputs.stream_path(topic)).where(covered.isNull() | (F.col("arrival_ts") > covered))
        for topic in ("crime_topic", "weather_topic")])
    return counters.read()


def form_post_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date check and double-submission flag for every form post."""
    from skyblotter.operators.forms import validate_posts

    return validate_posts(Inputs(spark, source_dir).form_posts())


def submit_weather_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather form posts turned into weather messages and written to a message folder."""
    from skyblotter.operators.forms import weather_messages
    from skyblotter.sources.topics import publish_messages

    root = job_root(spark, "submit_weather_forms", source_dir)
    return publish_messages(weather_messages(Inputs(spark, source_dir).form_posts()), f"{root}/weather_topic", "forms")


def submit_crime_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident form posts turned into incident messages and written to a message folder."""
    from skyblotter.operators.forms import incident_messages
    from skyblotter.sources.topics import publish_messages

    root = job_root(spark, "submit_crime_forms", source_dir)
    return publish_messages(incident_messages(Inputs(spark, source_dir).form_posts()), f"{root}/crime_topic", "forms")
