"""Stage tables: typed reads and rerunnable overwrites."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyblotter.schemas import RAW_INCIDENT_SCHEMA


def read_table(spark: SparkSession, path: str, schema: T.StructType = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, with an explicit schema when one is given (never inferred)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table, or no rows as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_raw_incidents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw incident lines already split into the 23 text fields."""
    return read_table(spark, path, RAW_INCIDENT_SCHEMA, fmt)


def overwrite_table(df: DataFrame, path: str, fmt: str = "orc", partition_by=None) -> DataFrame:
    """Replace every row of the table at ``path`` and return a read of the written table.

    Rerunning replaces the previous contents instead of failing on an existing table.
    The returned DataFrame starts from the written files, which cuts the lineage.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def overwrite_text_table(df: DataFrame, path: str, sep: str = "\x01", null_value: str = "\\N") -> None:
    """Write rows as plain delimited text (fields split by ``sep``, NULL as ``\\N``)."""
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_text_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\x01",
                    null_value: str = "\\N") -> DataFrame:
    """Read a delimited text table back with an explicit typed schema."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )
