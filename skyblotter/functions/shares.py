"""Turn additive counters into condition shares and the formatted share report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.schemas import CONDITIONS


def share(total: str, count: str) -> Column:
    """count / total * 100 as a double, dividing first; NULL when total is 0."""
    return F.try_divide(F.col(count).cast("double"), F.col(total).cast("double")) * 100.0


def condition_shares(counters: DataFrame, keys=("years", "months")) -> DataFrame:
    """Each condition's percentage of the month's incidents. Flags overlap, so shares of
    the six flags may add up past 100; clear plus the any-flag share is 100."""
    return counters.select(
        *keys,
        "total_crime",
        *[share("total_crime", f"{c}_total").alias(f"{c}_pct") for c in CONDITIONS],
    )


def format_share(total: str, count: str) -> Column:
    """' - %' for a zero count, else the share rounded half-up to five decimals and '%'."""
    return F.concat(
        F.when(F.col(count) == 0, F.lit(" - ")).otherwise(
            F.format_string("%.5f", share(total, count))
        ),
        F.lit("%"),
    )


def format_share_report(counters: DataFrame, keys=("years", "months"), with_total=False) -> DataFrame:
    """The served report: one formatted text per condition, clear first."""
    extra = ["total_crime"] if with_total else []
    return counters.select(
        *keys, *extra, *[format_share("total_crime", f"{c}_total").alias(c) for c in CONDITIONS]
    )
