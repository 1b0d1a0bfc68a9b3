"""Condition indicators: 0/1 columns per weather flag and the derived clear condition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.schemas import FLAGS


def any_flag(flags=FLAGS) -> Column:
    """True when any flag is true; NULL flags count as false, so the result is never NULL."""
    return F.greatest(*[F.coalesce(F.col(f), F.lit(False)) for f in flags])


def clear_flag(flags=FLAGS) -> Column:
    """Clear means no flag is true; an all-NULL day is clear."""
    return ~any_flag(flags)


def clear_indicator(flags=FLAGS) -> Column:
    """1 when no flag is true, else 0."""
    return F.when(any_flag(flags), 0).otherwise(1)


def condition_indicators(df: DataFrame, flags=FLAGS) -> DataFrame:
    """Add <flag>_delay (1 when the flag is true, else 0) and clear_delay."""
    return df.select(
        "*",
        *[F.when(F.col(f), 1).otherwise(0).alias(f"{f}_delay") for f in flags],
        clear_indicator(flags).alias("clear_delay"),
    )
