"""The keyed serving table of monthly counters.

Stored as one folder per month key, so publishing a set of months rewrites exactly those
folders (dynamic partition overwrite) and leaves every other month as it was.
"""

from pyspark.sql import DataFrame, SparkSession

from skyblotter.schemas import COUNTERS, SERVING_SCHEMA


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """The serving table with its declared types (the key stays text: '20011')."""
    return spark.read.schema(SERVING_SCHEMA).parquet(path).select("yearsmonth", *COUNTERS)


def publish_monthly(rows: DataFrame, path: str, replace_all: bool = False) -> DataFrame:
    """Upsert rows by ``yearsmonth``: supplied keys are replaced whole, others survive.

    Publishing the same rows again leaves the table unchanged. With ``replace_all`` the
    table is reset to exactly ``rows``.
    """
    (
        rows.select("yearsmonth", *COUNTERS)
        .repartition("yearsmonth")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("yearsmonth")
        .parquet(path)
    )
    return read_serving(rows.sparkSession, path)
