"""Batch jobs over one input folder.

Each public function takes ``(spark, source_dir)``, reads the tables it needs from that
folder, and returns a DataFrame. Jobs that must leave tables behind write them under
``job_root`` (inside the cluster's checkpoint folder) and return a read of the written
result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.operators import analytics as A
from skyblotter.operators import quality as Q
from skyblotter.sources import cells as C
from skyblotter.functions.dates import normalize_date
from skyblotter.operators import effects, gaps, nearest, observations, repeats_nearby
from skyblotter.operators.enrich import counts_with_weather, date_parts, incidents_with_weather, join_daily_weather
from skyblotter.operators.ingest import clean_incidents, tag_site
from skyblotter.operators.register import latest_lines
from skyblotter.operators.summary import condition_totals, monthly_condition_counts
from skyblotter.plans.batch import (
    BatchTables, rebuild, write_cleaned, write_monthly, write_with_station, write_with_weather,
)
from skyblotter.plans.batch import to_serving_rows
from skyblotter.plans.inputs import Inputs
from skyblotter.schemas import COUNTERS, DEFAULT_SITE
from skyblotter.session import checkpointed, job_root
from skyblotter.sources.serving import publish_monthly
from skyblotter.sources.tables import overwrite_table
from skyblotter.streaming.register import IncidentRegister, monthly_register_counters


def _tables(spark, job, source_dir) -> BatchTables:
    return BatchTables(job_root(spark, job, source_dir))


def weather_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy plan of cleaned incidents joined to station and weather (no stage written)."""
    i = Inputs(spark, source_dir)
    return incidents_with_weather(clean_incidents(i.crime_raw()), i.stations(), i.weather_summary())


def weather_counted(spark: SparkSession, source_dir: str, *keys: str) -> DataFrame:
    """Lazy plan of incidents counted per site, date and ``keys``, joined to the weather."""
    i = Inputs(spark, source_dir)
    return counts_with_weather(clean_incidents(i.crime_raw()), i.stations(), i.weather_summary(), *keys)


def clean_incident_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed incident stage (written, then read back)."""
    i = Inputs(spark, source_dir)
    return write_cleaned(i.crime_raw(), _tables(spark, "clean_incident_file", source_dir))


def incidents_with_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned incidents with the site's station code and date parts (stage written)."""
    i = Inputs(spark, source_dir)
    t = _tables(spark, "incidents_with_station", source_dir)
    return write_with_station(write_cleaned(i.crime_raw(), t), i.stations(), t)


def incidents_with_weather_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-joined incidents with the day's weather and 0/1 indicators (stage written)."""
    i = Inputs(spark, source_dir)
    t = _tables(spark, "incidents_with_weather", source_dir)
    with_station = write_with_station(write_cleaned(i.crime_raw(), t), i.stations(), t)
    return write_with_weather(with_station, i.weather_summary(), i.stations(), t)


def monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly condition counters, written as the delimited monthly table and read back."""
    t = _tables(spark, "monthly_condition_counts", source_dir)
    return write_monthly(weather_counted(spark, source_dir), t)


def batch_rebuild_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole batch layer into an empty serving table; every stage table is written."""
    i = Inputs(spark, source_dir)
    t = _tables(spark, "batch_rebuild_counters", source_dir)
    return rebuild(i.crime_raw(), i.stations(), i.weather_summary(), t)


def yearly_condition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition counters per calendar year."""
    return condition_totals(weather_counted(spark, source_dir), ["years"])


def daily_condition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition counters per incident date."""
    return A.daily_condition_counts(weather_counted(spark, source_dir))


def condition_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition counters per offence type (exact text; NULL is its own type)."""
    return condition_totals(weather_counted(spark, source_dir, "primarytype"), ["primarytype"])


def condition_counts_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition counters per police district and year."""
    return condition_totals(weather_counted(spark, source_dir, "district"), ["district", "years"])


def condition_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrest and domestic shares of incidents under each condition."""
    return A.condition_outcome_rates(weather_joined(spark, source_dir))


def condition_day_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per day of each condition, corrected for how often the weather occurs."""
    i = Inputs(spark, source_dir)
    return A.condition_day_rates(weather_counted(spark, source_dir), i.weather_summary(), i.stations())


def temperature_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident counts per ten-degree band of the day's mean temperature."""
    return A.temperature_band_counts(weather_counted(spark, source_dir))


def top_blocks_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten busiest blocks under each condition."""
    return A.top_blocks_by_condition(weather_joined(spark, source_dir))


def weekday_condition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition counters per ISO weekday."""
    return A.weekday_condition_counts(weather_counted(spark, source_dir))


def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total and clear share beside the previous calendar month's."""
    return A.month_over_month_change(monthly_condition_counts(weather_counted(spark, source_dir)))


def rolling_30_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 30-day incident count and rainy share per day with incidents."""
    return A.rolling_30_day_counts(A.daily_condition_counts(weather_counted(spark, source_dir)))


def block_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and arrests per block and month over the whole cleaned file."""
    return A.block_monthly_counts(clean_incidents(Inputs(spark, source_dir).crime_raw()))


def monthly_weather_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly weather at the site's station."""
    i = Inputs(spark, source_dir)
    return A.monthly_weather_profile(i.weather_summary(), i.stations())


def approx_distinct_blocks_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct blocks with weather-matched incidents per month."""
    return A.approx_distinct_blocks_by_month(weather_joined(spark, source_dir))


def approx_daily_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per condition."""
    return A.approx_daily_count_quantiles(A.daily_condition_counts(weather_counted(spark, source_dir)))


def heavy_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks with at least one percent of cleaned incidents."""
    return A.heavy_blocks(clean_incidents(Inputs(spark, source_dir).crime_raw()))


def station_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station names that would multiply or miss incidents in the station join."""
    return Q.station_name_conflicts(Inputs(spark, source_dir).stations())


def repeated_incident_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines present more than once with identical content."""
    return Q.repeated_incident_lines(Inputs(spark, source_dir).crime_raw())


def incident_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident ids carried by lines of different content."""
    return Q.incident_id_conflicts(Inputs(spark, source_dir).crime_raw())


def field_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric field, values that fail the small-integer conversion."""
    return Q.field_cast_failures(Inputs(spark, source_dir).crime_raw())


def date_spelling_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date spellings by class, with how many parse."""
    return Q.date_spelling_profile(Inputs(spark, source_dir).crime_raw())


def weather_duplicate_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days listed more than once in the weather history."""
    return Q.weather_duplicate_days(Inputs(spark, source_dir).weather_summary())


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days missing inside each station's weather history."""
    return Q.weather_coverage_gaps(Inputs(spark, source_dir).weather_summary())


def incident_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that never reach the monthly counts, with the first failing reason.

    All 23 raw fields are written to the quarantine table; the result is read from it.
    """
    i = Inputs(spark, source_dir)
    reach = Q.incident_reach(i.crime_raw(), i.stations(), i.weather_summary())
    path = f"{job_root(spark, 'incident_quarantine', source_dir)}/quarantine"
    stored = overwrite_table(reach.where(F.col("reason").isNotNull()), path, "parquet")
    return stored.select("reason", "unuse", "id", "casenumber", "happeddate", "block", "primarytype")


def ingest_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after each batch stage: scanned, required, with_station, with_weather."""
    i = Inputs(spark, source_dir)
    required = (F.col("unuse").isNotNull() & F.col("happeddate").isNotNull()).alias("required")
    lines = checkpointed(tag_site(  # a row per date, so that the incidents are read once
        i.crime_raw().groupBy(required, normalize_date("happeddate").alias("new_happeddate")).agg(F.count("*").alias("n"))))
    kept = lines.where("required")
    stations = i.stations().select(F.col("name").alias("cityname"), F.col("code").alias("station_code"))
    with_station = date_parts(kept).join(stations, "cityname")
    stages = [("scanned", lines), ("required", kept), ("with_station", with_station),
              ("with_weather", join_daily_weather(with_station, i.weather_summary()))]
    parts = [df.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiplied_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that the joins turn into more than one counted row."""
    i = Inputs(spark, source_dir)
    return Q.multiplied_incidents(clean_incidents(i.crime_raw()), i.stations(), i.weather_summary())


def monthly_text_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counters written as \\x01-delimited text and read back with the typed schema."""
    return write_monthly(weather_counted(spark, source_dir), _tables(spark, "monthly_text_roundtrip", source_dir))


def export_month_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch monthly counters as key-value cells with 8-byte values."""
    return C.export_month_cells(monthly_condition_counts(weather_counted(spark, source_dir)))


def import_month_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed monthly counters from the store dump."""
    return C.import_month_cells(Inputs(spark, source_dir).store_cells())


def import_weather_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed per-date weather conditions from the store dump."""
    return C.import_weather_cells(Inputs(spark, source_dir).store_cells())


def publish_monthly_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving table loaded from the store dump, then batch months published over it."""
    i = Inputs(spark, source_dir)
    t = _tables(spark, "publish_monthly_counters", source_dir)
    stored = C.import_month_cells(i.store_cells()).select(F.col("row_key").alias("yearsmonth"), *COUNTERS)
    publish_monthly(stored, t.serving, replace_all=True)
    monthly = write_monthly(weather_counted(spark, source_dir), t)
    return publish_monthly(to_serving_rows(monthly), t.serving)


def store_counter_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store counters against a fresh batch recount, month by month."""
    i = Inputs(spark, source_dir)
    store = C.import_month_cells(i.store_cells())
    batch = monthly_condition_counts(weather_counted(spark, source_dir))
    s = store.select("years", "months", *[F.col(c).alias(f"s_{c}") for c in COUNTERS])
    b = batch.select("years", "months", *[F.col(c).alias(f"b_{c}") for c in COUNTERS])
    j = s.join(b, ["years", "months"], "full_outer")
    same = None
    for c in COUNTERS:
        eq = F.coalesce(F.col(f"s_{c}") == F.col(f"b_{c}"), F.lit(False))
        same = eq if same is None else same & eq
    return j.select(
        "years", "months",
        F.col("s_total_crime").alias("store_total"),
        F.col("b_total_crime").alias("batch_total"),
        (~same).alias("differs"),
    )


def current_incident_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each incident's latest line; the whole register is stored, so that later files can be merged into it."""
    path = f"{job_root(spark, 'current_incident_register', source_dir)}/register"
    register = overwrite_table(latest_lines(Inputs(spark, source_dir).crime_raw()), path, "parquet")
    return register.select(
        "id", "casenumber", normalize_date("happeddate").alias("new_happeddate"), "block", "primarytype", "description",
        "location", "arrest", "domestic", "updatedate", "lines")


def weather_effect_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each weather condition raises or lowers the daily incidents of each offence type."""
    i = Inputs(spark, source_dir)
    return effects.weather_effect_by_type(clean_incidents(i.crime_raw()), i.weather_summary(), i.stations())


def nearest_station_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly condition counters per station, each incident under its nearest station's weather."""
    i = Inputs(spark, source_dir)
    return nearest.nearest_station_monthly_counts(clean_incidents(i.crime_raw()), i.stations(), i.weather_summary())


def station_history_coverage_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each site's incident dates that have a weather row at one of its stations."""
    inputs = Inputs(spark, source_dir)
    dates = clean_incident_file(spark, source_dir).where("new_happeddate is not null").select(
        F.col("cityname").alias("site"), F.col("new_happeddate").cast("date").alias("date")).distinct()
    weather = inputs.weather_summary().select("station", F.try_to_date(
        F.format_string("%04d-%02d-%02d", "year", "month", "day"), "yyyy-MM-dd").alias("date"))
    covered = (
        inputs.stations().select(F.col("name").alias("site"), F.col("code").alias("station"))
        .join(weather, "station").select("site", "date").distinct().withColumn("covered", F.lit(1))
    )
    counts = dates.join(covered, ["site", "date"], "left").groupBy("site").agg(
        F.count("*").alias("incident_dates"), F.count("covered").alias("covered_dates"))
    return counts.withColumn("coverage", F.col("covered_dates") / F.col("incident_dates"))


def observed_daily_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily weather history made from single observations, stored as a table for the weather join."""
    path = f"{job_root(spark, 'observed_daily_history', source_dir)}/history"
    return overwrite_table(observations.daily_history(Inputs(spark, source_dir).weather_observations()), path, "parquet")


def fill_weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily weather history with missing days taken from the nearest station, stored as a table for the weather join."""
    i = Inputs(spark, source_dir)
    path = f"{job_root(spark, 'fill_weather_gaps', source_dir)}/history"
    return overwrite_table(gaps.complete_history(i.weather_summary(), i.stations()), path, "parquet")


def near_repeat_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely an incident is followed by another of its offence type nearby, for each of the next eight weeks."""
    return repeats_nearby.near_repeat_risk(latest_lines(Inputs(spark, source_dir).crime_raw()))


def incident_rates_by_observed_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per hour of each condition observed at the site when they happened."""
    i = Inputs(spark, source_dir)
    site = i.stations().where(F.col("name") == DEFAULT_SITE).select(F.col("code").alias("station"))
    return observations.incident_rates(i.crime_raw(), i.weather_observations().join(site, "station", "left_semi"))


def stream_register_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly condition counts of distinct incidents, after taking in the incident files that are new."""
    i = Inputs(spark, source_dir)
    register = IncidentRegister(spark, job_root(spark, "stream_register_counters", source_dir))
    register.run_available(i.stream_path("crime_raw"))
    site = i.stations().where(F.col("name") == DEFAULT_SITE).select(F.col("code").alias("station"))
    return monthly_register_counters(register.incidents_by_date(), i.weather_summary().join(site, "station", "left_semi"))
