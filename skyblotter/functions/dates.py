"""Date expressions.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Impossible dates (February 30) and malformed text give NULL rather than an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading month/day/year of an export date, after optional spaces; the rest is ignored.
EXPORT_DATE_PREFIX = r"^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"

# Digits alone; unlike $, \z doesn't accept a line break after them.
DIGITS = r"^[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A DATE from integer parts, NULL when any part is NULL or no such day exists."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    valid = (
        year.isNotNull() & month.isNotNull() & day.isNotNull()
        & year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    )
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def parse_export_date(text) -> Column:
    """Parse the leading M/d/yyyy of an export date to a DATE (NULL if absent or impossible)."""
    prefix = F.regexp_extract(_col(text), EXPORT_DATE_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "M/d/yyyy"))


def normalize_date(text) -> Column:
    """Export date text rewritten as yyyy-MM-dd text, NULL when it does not parse."""
    return F.date_format(parse_export_date(text), "yyyy-MM-dd")


def date_from_digit_strings(year, month, day) -> Column:
    """A DATE from three strings of ASCII digits (leading zeros allowed, nothing else)."""
    y, m, d = _col(year), _col(month), _col(day)
    digits = y.rlike(DIGITS) & m.rlike(DIGITS) & d.rlike(DIGITS)
    return F.when(
        digits,
        date_from_parts(y.try_cast("int"), m.try_cast("int"), d.try_cast("int")),
    )


def month_key(year, month) -> Column:
    """Serving row key: year and month as unpadded decimal text concatenated ('20011')."""
    return F.concat(_col(year).cast("string"), _col(month).cast("string"))


def day_key(date) -> Column:
    """Weather store row key: year, month and day unpadded and concatenated ('2024111').

    Different dates can share a key (January 11 and November 1); keep the typed date
    next to it wherever the two must be told apart.
    """
    d = _col(date)
    return F.concat(
        F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string")
    )
