"""Typed access to the input tables of one folder (one Parquet file or folder per table)."""

from pyspark.sql import DataFrame, SparkSession

from skyblotter import schemas as S
from skyblotter.sources.tables import read_table


class Inputs:
    """Lazily read input tables from ``source_dir`` with their declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob that names exactly this table's files, usable as a stream source."""
        return f"{self.source_dir}/{{{name}.parquet}}"

    def _read(self, name: str, schema=None) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def crime_raw(self) -> DataFrame:
        return self._read("crime_raw", S.RAW_INCIDENT_SCHEMA)

    def stations(self) -> DataFrame:
        return self._read("stations", S.STATION_SCHEMA)

    def weather_summary(self) -> DataFrame:
        return self._read("weather_summary", S.WEATHER_SCHEMA)

    def crime_topic(self) -> DataFrame:
        return self._read("crime_topic", S.TOPIC_SCHEMA)

    def weather_topic(self) -> DataFrame:
        return self._read("weather_topic", S.TOPIC_SCHEMA)

    def form_posts(self) -> DataFrame:
        return self._read("form_posts", S.FORM_POST_SCHEMA)

    def store_cells(self) -> DataFrame:
        return self._read("store_cells", S.STORE_CELL_SCHEMA)

    def weather_observations(self) -> DataFrame:
        return self._read("weather_observations", S.OBSERVATION_SCHEMA)

    def table(self, name: str) -> DataFrame:
        return self._read(name)
