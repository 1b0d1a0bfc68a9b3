"""Report form submissions: validation and conversion into topic messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_digit_strings
from skyblotter.schemas import FLAGS


def _json_string(c):
    """A JSON string literal of a text column (standard escaping); NULL stays NULL."""
    literal = F.regexp_replace(F.regexp_replace(F.to_json(F.array(c)), r"^\[", ""), r"\]$", "")
    return F.when(c.isNotNull(), literal)


def _members(pairs):
    """Compact JSON members 'key:value' for the non-NULL values, in the given order."""
    return F.concat(F.lit("{"), F.concat_ws(",", *[
        F.when(v.isNotNull(), F.concat(F.lit(f'"{k}":'), v)) for k, v in pairs
    ]), F.lit("}"))


def is_ticked(c):
    """A form box counts as ticked for any non-empty text, including '0' and 'false'."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def weather_messages(posts: DataFrame) -> DataFrame:
    """Weather form posts as compact JSON weather messages (date text left unvalidated)."""
    rows = posts.where(F.col("form") == "weather")
    flags = {f: is_ticked(F.col(f)) for f in FLAGS}
    clear = ~F.greatest(*flags.values())
    pairs = [(k, _json_string(F.col(k))) for k in ("year", "month", "day")]
    pairs.append(("clear", F.when(clear, "true").otherwise("false")))
    pairs += [(f, F.when(flags[f], "true").otherwise("false")) for f in FLAGS]
    return rows.select("post_id", _members(pairs).alias("value"))


def incident_messages(posts: DataFrame) -> DataFrame:
    """Incident form posts as compact JSON incident messages (date text unchanged)."""
    rows = posts.where(F.col("form") == "crime")
    pairs = [(k, _json_string(F.col(k))) for k in ("year", "month", "day")]
    return rows.select("post_id", _members(pairs).alias("value"))


def previous_row(df: DataFrame, order_col: str, cols, bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``_p``: a struct of ``order_col`` and ``cols`` of the row immediately before
    each row in ``order_col`` order (NULL for the first row).

    Rows are grouped into buckets of ``bucket_width`` consecutive ``order_col`` values and
    ordered inside each bucket, so no task holds more than one bucket. The first row of
    a bucket takes the last row of the nearest earlier non-empty bucket, looked up in a
    table with one row per bucket.
    """
    fields = [order_col, *cols]
    staged = df.withColumn("_b", F.floor(F.col(order_col) / F.lit(bucket_width)))
    inner = Window.partitionBy("_b").orderBy(order_col)
    staged = staged.withColumn("_p", F.lag(F.struct(*fields)).over(inner))
    last = staged.groupBy("_b").agg(F.max_by(F.struct(*fields), F.col(order_col)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.orderBy("_b"))).select("_b", "_carry")
    joined = staged.join(carry, "_b", "left")
    return joined.withColumn("_p", F.coalesce(F.col("_p"), F.col("_carry"))).drop("_b", "_carry")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Status of each post's date, and the post it repeats: the immediately preceding
    post (next smaller ``post_id``) when it has the same form and identical fields."""
    parts = [F.col(c) for c in ("year", "month", "day")]
    missing = F.greatest(*[F.coalesce(p == "", F.lit(True)) for p in parts])
    date = date_from_digit_strings(*parts)
    status = F.when(missing, "missing_field").when(date.isNull(), "bad_date").otherwise("ok")
    fields = ["form", "year", "month", "day", *FLAGS]
    staged = previous_row(posts.select("post_id", *fields), "post_id", fields)
    same = None
    for c in fields:
        e = F.col(c).eqNullSafe(F.col(f"_p.{c}"))
        same = e if same is None else same & e
    return staged.select(
        "post_id", status.alias("status"),
        F.when(status == "ok", date).alias("event_date"),
        F.when(F.col("_p").isNotNull() & same, F.col("_p.post_id")).alias("repeat_of"),
    )
