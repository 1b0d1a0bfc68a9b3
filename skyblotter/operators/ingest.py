"""Clean raw incident lines into the typed incident stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.casts import to_smallint
from skyblotter.functions.dates import normalize_date
from skyblotter.schemas import DEFAULT_SITE, RAW_INCIDENT_FIELDS, SMALLINT_FIELDS


def filter_required(raw: DataFrame) -> DataFrame:
    """Keep lines whose first field and raw date are present. Unparseable dates pass;
    only lines cut short before the date (or with no first field) drop here."""
    return raw.where(F.col("unuse").isNotNull() & F.col("happeddate").isNotNull())


def tag_site(df: DataFrame, site=DEFAULT_SITE) -> DataFrame:
    """Add ``cityname``: the site literal, or a column when incidents come from several sites."""
    value = site if isinstance(site, Column) else F.lit(site)
    return df.withColumn("cityname", value)


def clean_incidents(raw: DataFrame, site=DEFAULT_SITE) -> DataFrame:
    """The cleaned stage: required lines, normalized date, small-integer fields, site tag.

    One output row per kept line (repeats stay repeated), 24 columns: the raw fields
    with ``happeddate`` replaced by ``new_happeddate`` (yyyy-MM-dd text or NULL) and
    ``cityname`` appended. A map-only step: no shuffle.
    """
    kept = filter_required(raw)
    cols = []
    for c in RAW_INCIDENT_FIELDS:
        if c == "happeddate":
            cols.append(normalize_date(F.col(c)).alias("new_happeddate"))
        elif c in SMALLINT_FIELDS:
            cols.append(to_smallint(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return tag_site(kept.select(*cols), site)
