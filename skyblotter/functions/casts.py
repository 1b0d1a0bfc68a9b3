"""Lenient numeric conversion of export text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fractional part: the only shapes that convert.
NUMBER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_smallint(text) -> Column:
    """Integer part of a numeric text as SMALLINT ('11.0' is 11).

    Empty text, letter codes such as '08B', spaces and values outside the SMALLINT range
    give NULL; nothing raises.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT), F.regexp_extract(t, NUMBER_TEXT, 1).try_cast("smallint"))


def has_fraction(text) -> Column:
    """True when the text is numeric and written with a fractional part."""
    t = _col(text)
    return t.rlike(NUMBER_TEXT) & (F.regexp_extract(t, NUMBER_TEXT, 2) != "")


def is_true_text(text) -> Column:
    """True when the text, trimmed of spaces and ignoring case, is 'true' (NULL is false)."""
    return F.coalesce(F.lower(F.trim(_col(text))) == "true", F.lit(False))
