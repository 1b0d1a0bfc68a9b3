"""A register with each incident's latest line, into which further files can be merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.schemas import RAW_INCIDENT_FIELDS

# MM/dd/yyyy hh:mm:ss AM or PM, and nothing else.
UPDATE_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"


def update_order(text: str) -> Column:
    """An update time as text that sorts by time, in no time zone; NULL for other spellings and unreal dates."""
    t = F.col(text)
    day = F.date_format(F.try_to_date(F.substring(t, 1, 10), "MM/dd/yyyy"), "yyyy-MM-dd")
    hour = F.when(F.substring(t, 12, 2) == "12", "00").otherwise(F.substring(t, 12, 2))
    return F.when(t.rlike(UPDATE_TIME), F.concat(day, F.substring(t, 21, 2), hour, F.substring(t, 14, 6)))


def line_version() -> Column:
    """Sorts an incident's lines: by update time, then by how many fields are given, then by the fields in order."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in RAW_INCIDENT_FIELDS)
    return F.struct(update_order("updatedate").alias("updated"), filled.alias("filled"), *RAW_INCIDENT_FIELDS)


def latest_lines(lines: DataFrame, register: DataFrame = None) -> DataFrame:
    """One whole line per incident id, and how many there were (``lines``).

    The line updated last wins; then the one with the most fields, then the greatest by its
    fields in order. Header lines and lines without an id are left out. With a ``register``
    that this function returned earlier, the lines are merged into it. The maximum is taken
    within each task first, so an id with very many lines doesn't burden a single one.
    """
    rows = lines.select(*RAW_INCIDENT_FIELDS, F.lit(1).cast("long").alias("lines"))
    if register is not None:
        rows = rows.unionByName(register)
    return (
        rows.where(~F.col("id").isin("", "ID")).groupBy("id").agg(F.max(line_version()).alias("newest"), F.sum("lines").alias("lines"))
        .select(*[f"newest.{c}" for c in RAW_INCIDENT_FIELDS], "lines")
    )
