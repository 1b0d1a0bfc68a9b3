"""Decode live report messages and classify the ones that cannot be used.

A message value must be one JSON object. Incident messages carry year, month and day as
JSON strings of ASCII digits naming a real date; weather messages add the six flags as
JSON booleans (an absent flag is false). Unknown fields are ignored and the message's own
``clear`` field is never trusted: clear is recomputed from the flags.

Decoding uses Spark's VARIANT type, so the type of each field is checked exactly
(``2024`` and ``"2024"`` differ) without any Python in the hot path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_digit_strings
from skyblotter.functions.indicators import clear_flag
from skyblotter.schemas import FLAGS

INCIDENT = "incident"
WEATHER = "weather"

# Reasons a message is set aside, in the order they are checked.
REASONS = ("not_json", "missing_field", "bad_date", "bad_flag")


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    Spark's parser ignores what follows the first value. Inside an array that would break the
    array, or make it longer, which the same text inside an object would not survive.
    """
    wrapped = (F.concat(F.lit(a), text, F.lit(b)) for a, b in (("[", "]"), ('{"m":', "}")))
    array, member = (F.try_parse_json(t) for t in wrapped)
    return array.isNotNull() & member.isNotNull()


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def decode_messages(df: DataFrame, kind: str) -> DataFrame:
    """Add ``kind``, ``valid``, ``reason``, ``event_date``, the six flags and ``clear``.

    Flags and clear are set only for valid weather messages and NULL otherwise; every
    input row is kept, so invalid rows can be routed to a quarantine table.
    """
    parsed = df.select("*", F.try_parse_json("value").alias("_v"))
    v = F.col("_v")
    is_object = F.coalesce(
        _is_one_value(F.col("value")) & F.schema_of_variant(v).startswith("OBJECT"),
        F.lit(False),
    )
    strings_ok = None
    for name in ("year", "month", "day"):
        ok = F.coalesce(_field_type(v, name) == "STRING", F.lit(False))
        strings_ok = ok if strings_ok is None else strings_ok & ok
    event_date = date_from_digit_strings(
        F.variant_get(v, "$.year", "string"),
        F.variant_get(v, "$.month", "string"),
        F.variant_get(v, "$.day", "string"),
    )
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~strings_ok, F.lit("missing_field"))
        .when(event_date.isNull(), F.lit("bad_date"))
    )
    if kind == WEATHER:
        flags_ok = None
        for f in FLAGS:
            t = _field_type(v, f)
            ok = t.isNull() | (t == "BOOLEAN")
            flags_ok = ok if flags_ok is None else flags_ok & ok
        reason = reason.when(~flags_ok, F.lit("bad_flag"))
    staged = parsed.select(
        "*", F.lit(kind).alias("kind"), reason.alias("reason"), event_date.alias("_date")
    )
    valid = F.col("reason").isNull()
    cols = [c for c in df.columns] + [
        "kind",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("_date")).alias("event_date"),
    ]
    if kind == WEATHER:
        flag_cols = [
            F.when(valid, F.coalesce(F.variant_get(v, f"$.{f}", "boolean"), F.lit(False))).alias(f)
            for f in FLAGS
        ]
    else:
        flag_cols = [F.lit(None).cast("boolean").alias(f) for f in FLAGS]
    out = staged.select(*cols, *flag_cols)
    return out.withColumn(
        "clear", F.when(F.col(FLAGS[0]).isNotNull(), clear_flag())
    )
