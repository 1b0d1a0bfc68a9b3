"""Data-quality diagnostics for the incident file, the station list and the weather history.

Duplicate and conflict checks group on the full row (NULLs group together), first
per exact content and then per key, so a heavily repeated line or id is reduced inside
each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.casts import has_fraction, to_smallint
from skyblotter.functions.dates import date_from_parts, parse_export_date
from skyblotter.operators.analytics import site_weather
from skyblotter.operators.ingest import filter_required
from skyblotter.schemas import DEFAULT_SITE, FLAGS, RAW_INCIDENT_FIELDS, SMALLINT_FIELDS


def station_name_conflicts(stations: DataFrame) -> DataFrame:
    """Site names that differ only by case or surrounding spaces, or are listed twice."""
    norm = F.upper(F.trim(F.col("name")))
    g = stations.groupBy(norm.alias("norm_name")).agg(
        F.count_distinct("name").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("code").alias("codes"),
    )
    return g.where((F.col("spellings") >= 2) | (F.col("rows") >= 2))


def repeated_incident_lines(raw: DataFrame) -> DataFrame:
    """Groups of raw lines equal in all 23 fields, with two or more copies."""
    g = raw.groupBy(*RAW_INCIDENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("unuse", "id", "copies")


def incident_id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids whose lines differ in content (ignoring ``unuse``); header lines excluded."""
    rest = [c for c in RAW_INCIDENT_FIELDS if c != "unuse"]
    rows = raw.where(F.col("id").isNotNull() & (F.col("id") != "ID"))
    versions = rows.groupBy(*rest).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("long").alias("lines"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("versions") >= 2)


def field_cast_failures(raw: DataFrame) -> DataFrame:
    """Per small-integer field: non-empty values, failed conversions, fractional spellings."""
    rows = filter_required(raw)
    aggs = []
    for c in SMALLINT_FIELDS:
        x = F.col(c)
        non_empty = x.isNotNull() & (x != "")
        converted = to_smallint(x)
        aggs += [
            F.count_if(non_empty).alias(f"{c}__ne"),
            F.count_if(non_empty & converted.isNull()).alias(f"{c}__f"),
            F.count_if(has_fraction(x) & converted.isNotNull()).alias(f"{c}__fr"),
        ]
    wide = rows.agg(*aggs)
    args = ", ".join(f"'{c}', {c}__ne, {c}__f, {c}__fr" for c in SMALLINT_FIELDS)
    return wide.select(
        F.expr(f"stack({len(SMALLINT_FIELDS)}, {args}) as (field, non_empty, failed, fractional)")
    )


def date_spelling_class(col):
    """Class of a raw date spelling, first match wins."""
    return (
        F.when(col == "", "empty")
        .when(col.startswith(" "), "leading_space")
        .when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (?s:.+)"), "padded_with_time")
        .when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), "padded")
        .when(col.rlike(r"^([0-9]/[0-9]{1,2}|[0-9]{1,2}/[0-9])/[0-9]{4}"), "unpadded")
        .otherwise("other")
    )


def date_spelling_profile(raw: DataFrame) -> DataFrame:
    """Counts of raw date spellings by class, with how many of each parse."""
    rows = raw.where(F.col("happeddate").isNotNull())
    return rows.groupBy(date_spelling_class(F.col("happeddate")).alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_export_date(F.col("happeddate")).isNotNull()).alias("parsed"),
    )


def weather_duplicate_days(weather: DataFrame) -> DataFrame:
    """Station-days listed more than once, and whether the copies disagree."""
    keys = ["station", "year", "month", "day"]
    values = ["meantemperature", "meanvisibility", "meanwindspeed", *FLAGS]
    versions = weather.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    per_day = versions.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("_versions")
    )
    return per_day.where(F.col("copies") >= 2).select(
        "station",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        "copies",
        (F.col("_versions") > 1).alias("conflicting"),
    )


def weather_coverage_gaps(weather: DataFrame) -> DataFrame:
    """Days missing from each station's history between its first and last real date.

    The calendar of each station is generated from its own range (bounded by the
    calendar, not by the data volume) and anti-joined with the days present.
    """
    d = date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    present = weather.select("station", d.alias("d")).where(F.col("d").isNotNull())
    ranges = present.groupBy("station").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = ranges.select("station", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    have = present.select("station", F.col("d").alias("missing_date")).distinct()
    return calendar.join(have, ["station", "missing_date"], "left_anti")


def incident_reach(raw: DataFrame, stations: DataFrame, weather: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Each raw line with the first reason it never reaches the weather-joined stage.

    ``reason`` is NULL for lines that produce at least one weather-joined row. Station
    and weather lookups go through small tables keyed by date.
    """
    site_codes = stations.where(F.col("name") == site).select("code")
    has_station = site_codes.limit(1).count() > 0
    days = (
        site_weather(weather, stations, site)
        .select(date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")).alias("_d"))
        .distinct()
        .withColumn("_has_weather", F.lit(True))
    )
    d = parse_export_date(F.col("happeddate"))
    staged = raw.withColumn("_date", d)
    joined = staged.join(days, F.col("_date") == F.col("_d"), "left")
    reason = (
        F.when(F.col("happeddate").isNull() | F.col("unuse").isNull(), "short_line")
        .when(F.col("_date").isNull(), "bad_date")
        .when(F.lit(not has_station), "no_station")
        .when(F.col("_has_weather").isNull(), "no_weather")
    )
    return joined.select(reason.alias("reason"), *RAW_INCIDENT_FIELDS)


def multiplied_incidents(cleaned: DataFrame, stations: DataFrame, weather: DataFrame,
                         site: str = DEFAULT_SITE) -> DataFrame:
    """Cleaned lines that the station and weather joins turn into two or more rows.

    Fan-out is computed once per date from the small station and weather tables and
    looked up per line, so no line is ever multiplied to be counted.
    """
    site_rows = stations.where(F.col("name") == site).select(F.col("code").alias("_code"))
    per_code = site_rows.groupBy("_code").agg(F.count(F.lit(1)).alias("_station_copies"))
    station_rows = site_rows.count()
    w = weather.select(
        "station",
        date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")).alias("_d"),
    )
    per_code_day = w.join(per_code, F.col("station") == F.col("_code")).groupBy(
        "_d", "_code", "_station_copies"
    ).agg(F.count(F.lit(1)).alias("_wrows"))
    per_day = per_code_day.groupBy("_d").agg(
        F.max("_wrows").alias("weather_rows"),
        F.sum(F.col("_wrows") * F.col("_station_copies")).cast("long").alias("output_rows"),
    )
    d = F.try_to_date(F.col("new_happeddate"), "yyyy-MM-dd")
    j = cleaned.withColumn("_date", d).join(per_day, F.col("_date") == F.col("_d"))
    return j.where(F.col("output_rows") >= 2).select(
        "id", "casenumber", "new_happeddate",
        F.lit(station_rows).cast("long").alias("station_rows"),
        F.col("weather_rows").cast("long").alias("weather_rows"),
        "output_rows",
    )


__all__ = [
    "station_name_conflicts", "repeated_incident_lines", "incident_id_conflicts",
    "field_cast_failures", "date_spelling_profile", "weather_duplicate_days",
    "weather_coverage_gaps", "incident_reach", "multiplied_incidents",
]
