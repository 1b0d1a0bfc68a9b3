"""Look back along an order without sorting a whole key in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16
BUCKET_ROWS = 1 << 16


def width_for(lowest: int, highest: int, rows: int) -> int:
    """Width of buckets that hold about ``BUCKET_ROWS`` of so many rows spread over this range."""
    return max(1, (highest - lowest + 1) * BUCKET_ROWS // max(rows, 1))


def highest_before(rows: DataFrame, keys: list[str], order: str, value: Column, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``before``: the highest ``value`` among earlier rows with the same keys, without NULL.

    ``order`` is a whole number; of rows with an equal one, none is earlier than the other.
    Rows are sorted within buckets of ``bucket_width`` of it, and what holds at a bucket's
    start comes from a table with one row for each key and bucket. So a key that most rows
    share is spread over many tasks, and the result doesn't depend on the width.
    """
    parted = [*keys, "_bucket"]
    staged = rows.withColumns({"_bucket": F.floor(F.col(order) / F.lit(bucket_width)), "_value": value})
    earlier = Window.partitionBy(*parted).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy(*parted).agg(F.max("_value").alias("_end")).select(*parted, F.max("_end").over(buckets).alias("_start"))
    return staged.withColumn("_own", F.max("_value").over(earlier)).join(starts, parted, "left").withColumn(
        "before", F.greatest("_own", "_start")).drop("_own", "_start", "_bucket", "_value")


def last_before(rows: DataFrame, keys: list[str], order: str, value: str, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``before``: the last ``value`` that isn't NULL among earlier rows with the same keys, as in ``highest_before``."""
    given = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("at"), F.col(value).alias("value")))
    return highest_before(rows, keys, order, given, bucket_width).withColumn("before", F.col("before.value"))
