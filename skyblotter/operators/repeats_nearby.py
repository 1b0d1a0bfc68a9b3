"""How likely an incident is followed by another of its type nearby, week by week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skyblotter.functions.dates import parse_export_date
from skyblotter.session import checkpointed

WEEKS = 8
DAYS = 7 * WEEKS
NEARBY = 1000  # feet
CELL = 708  # feet; two whole-foot positions in one such square are never more than NEARBY apart

# Squares and spans of days in which positions are compared, large enough that few incidents reach into several.
SQUARE, SPAN = 4096, 2 * DAYS


def incident_places(register: DataFrame) -> DataFrame:
    """Incidents (``n``) per type, day and position, for those with a date and a position in whole feet.

    ``kind`` wraps the type, so that incidents without one are compared with each other.
    """
    position = [F.when(F.col(c).rlike(r"^[0-9]{1,7}\z"), F.col(c).try_cast("int")).alias(a)
                for c, a in (("xcoordinate", "x"), ("ycoordinate", "y"))]
    day = F.unix_date(parse_export_date("happeddate")).alias("day")
    rows = register.select(F.struct("primarytype").alias("kind"), day, *position).dropna(subset=["day", "x", "y"])
    return rows.groupBy("kind", "day", "x", "y").agg(F.count("*").alias("n"))


def _part(value: Column, size: int) -> Column:
    return F.floor(value / size)


def _parts(first: Column, last: Column, size: int) -> Column:
    return F.explode(F.sequence(_part(first, size), _part(last, size)))


def _week(days: Column) -> Column:
    return F.ceil(days / 7).cast("int")


def near_repeat_risk(register: DataFrame) -> DataFrame:
    """Incidents per type and week 1 to 8, and how many were followed nearby in that week (``repeated``).

    A follower has the same type, is at most 1,000 feet away and is dated 1 to 7 days later for
    week 1, 8 to 14 for week 2, and so on. Only incidents with eight weeks of data after them count.

    Where incidents are frequent, nearly all weeks are settled by looking whether the same small
    square has any incident then, which takes one row per square and day. Only the remaining
    weeks are settled by comparing positions, so the work doesn't grow with the square of the
    number of incidents in one place.

    Both large joins ask for a merge join. Spark estimates these tables from the size of compressed
    files, which is far too low, and could otherwise collect millions of rows to broadcast them.
    """
    x, y, day = F.col("x"), F.col("y"), F.col("day")
    places = checkpointed(incident_places(register))
    cell = ["kind", "cell_x", "cell_y"]
    placed = places.withColumns({"cell_x": _part(x, CELL), "cell_y": _part(y, CELL)})
    later = Window.partitionBy(*cell).orderBy("day").rangeBetween(1, DAYS)
    here = placed.select(*cell, "day").distinct().withColumn(
        "here", F.array_distinct(F.transform(F.collect_list("day").over(later), lambda d: _week(d - day))))
    last = places.agg(F.max("day") - DAYS).scalar()
    starts = checkpointed(placed.where(day <= last).join(here.hint("merge"), [*cell, "day"]).select("kind", "day", "x", "y", "n", "here"))

    every_week = F.sequence(F.lit(1), F.lit(WEEKS))
    keys = ["kind", "square_x", "square_y", "span"]
    unsettled = (
        starts.withColumn("unsettled", F.array_except(every_week, "here")).where(F.size("unsettled") > 0).drop("here")
        .withColumn("square_x", _parts(x - NEARBY, x + NEARBY, SQUARE))
        .withColumn("square_y", _parts(y - NEARBY, y + NEARBY, SQUARE))
        .withColumn("span", _parts(day + 1, day + DAYS, SPAN))
    )
    followers = places.select(
        "kind", _part(x, SQUARE).alias("square_x"), _part(y, SQUARE).alias("square_y"), _part(day, SPAN).alias("span"),
        day.alias("then"), x.alias("there_x"), y.alias("there_y"))
    east, north = x - F.col("there_x"), y - F.col("there_y")
    compared = (
        unsettled.join(followers.hint("merge"), keys).withColumn("week", _week(F.col("then") - day))
        .where(F.array_contains("unsettled", F.col("week")) & (F.abs(east) <= NEARBY) & (F.abs(north) <= NEARBY))
        .where(east * east + north * north <= NEARBY * NEARBY)
        .select("kind", "day", "x", "y", "n", "week").distinct()
    )
    repeated = starts.select("kind", "n", F.explode("here").alias("week")).unionByName(compared.select("kind", "n", "week"))
    return (
        starts.groupBy("kind").agg(F.sum("n").alias("incidents")).withColumn("week", F.explode(every_week))
        .join(repeated.groupBy("kind", "week").agg(F.sum("n").alias("repeated")), ["kind", "week"], "left")
        .select("kind.primarytype", "week", "incidents", F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"))
        .withColumn("share", F.col("repeated") / F.col("incidents"))
    )
