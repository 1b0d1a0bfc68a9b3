"""The batch layer: raw incident lines to published monthly counters, every stage written.

Stages (each overwritten in full, so the whole layer can be rerun):

1. ``cleaned``       required lines, normalized date, small integers, site tag
2. ``with_station``  joined to the site's station(s), date split into parts
3. ``with_weather``  joined to the station-day weather, 0/1 condition indicators
4. ``monthly``       per-month counters, as \\x01-delimited text read back typed
5. ``serving``       counters keyed by the unpadded month key, one folder per key

Each stage is read back from its files before the next one runs, so a lost executor
recomputes at most one stage and no lineage spans the whole layer.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.operators.enrich import join_daily_weather, join_stations
from skyblotter.operators.ingest import clean_incidents
from skyblotter.operators.summary import monthly_condition_counts
from skyblotter.schemas import COUNTERS, DEFAULT_SITE, MONTHLY_SCHEMA
from skyblotter.sources.serving import publish_monthly
from skyblotter.sources.tables import overwrite_table, overwrite_text_table, read_text_table


@dataclass
class BatchTables:
    root: str
    fmt: str = "orc"

    @property
    def cleaned(self):
        return f"{self.root}/cleaned"

    @property
    def with_station(self):
        return f"{self.root}/with_station"

    @property
    def with_weather(self):
        return f"{self.root}/with_weather"

    @property
    def monthly(self):
        return f"{self.root}/monthly"

    @property
    def serving(self):
        return f"{self.root}/serving"


def write_cleaned(raw: DataFrame, tables: BatchTables, site=DEFAULT_SITE) -> DataFrame:
    return overwrite_table(clean_incidents(raw, site), tables.cleaned, tables.fmt)


def write_with_station(cleaned: DataFrame, stations: DataFrame, tables: BatchTables) -> DataFrame:
    return overwrite_table(join_stations(cleaned, stations), tables.with_station, tables.fmt)


def write_with_weather(with_station: DataFrame, weather: DataFrame, stations: DataFrame,
                       tables: BatchTables) -> DataFrame:
    return overwrite_table(
        join_daily_weather(with_station, weather, stations), tables.with_weather, tables.fmt
    )


def write_monthly(with_weather: DataFrame, tables: BatchTables) -> DataFrame:
    """Write the monthly counters as delimited text and return them read back typed."""
    overwrite_text_table(monthly_condition_counts(with_weather), tables.monthly)
    return read_text_table(with_weather.sparkSession, tables.monthly, MONTHLY_SCHEMA)


def to_serving_rows(monthly: DataFrame) -> DataFrame:
    """Monthly counters keyed by the unpadded month key ('20011' is January 2001)."""
    key = F.concat(F.col("years").cast("string"), F.col("months").cast("string"))
    return monthly.select(key.alias("yearsmonth"), *COUNTERS)


def rebuild(raw: DataFrame, stations: DataFrame, weather: DataFrame, tables: BatchTables,
            site=DEFAULT_SITE) -> DataFrame:
    """Run all stages and publish every month; returns the serving table."""
    cleaned = write_cleaned(raw, tables, site)
    with_station = write_with_station(cleaned, stations, tables)
    with_weather = write_with_weather(with_station, weather, stations, tables)
    monthly = write_monthly(with_weather, tables)
    return publish_monthly(to_serving_rows(monthly), tables.serving, replace_all=True)
