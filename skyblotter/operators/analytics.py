"""Reports over weather-matched incidents and the daily weather history.

Every report is an aggregation with partial (map-side) combining, so a hot key such as a
single block or date is reduced inside each task before anything is shuffled. Reports
over per-day or per-month tables use joins on computed keys instead of global windows,
so no step funnels a whole table through one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyblotter.functions.casts import is_true_text
from skyblotter.functions.dates import date_from_parts
from skyblotter.functions.indicators import any_flag
from skyblotter.operators.summary import condition_totals, incidents_per_row
from skyblotter.schemas import CONDITIONS, DEFAULT_SITE, FLAGS
from skyblotter.session import checkpointed


def incident_date(df: DataFrame) -> Column:
    return F.make_date("years", "months", "days")


def daily_condition_counts(with_weather: DataFrame) -> DataFrame:
    """Counters per calendar day of the incident, as ``event_date``."""
    return condition_totals(
        with_weather.withColumn("event_date", incident_date(with_weather)), ["event_date"]
    )


def weekday_condition_counts(with_weather: DataFrame) -> DataFrame:
    """Counters per ISO weekday of the incident date (1 Monday ... 7 Sunday)."""
    wd = (F.weekday(incident_date(with_weather)) + 1).alias("weekday")
    return condition_totals(with_weather.withColumn("weekday", wd), ["weekday"])


def _stack(pairs, name_col: str, value_col: str) -> Column:
    """``stack`` expression turning (label, column) pairs into rows."""
    args = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) as ({name_col}, {value_col})")


def condition_outcome_rates(with_weather: DataFrame) -> DataFrame:
    """Per condition: incidents, arrests, domestic incidents and the two rates."""
    arrest = is_true_text("arrest").cast("int")
    domestic = is_true_text("domestic").cast("int")
    sums = []
    for c in CONDITIONS:
        d = F.col(f"{c}_delay")
        sums += [
            F.sum(d).cast("long").alias(f"{c}__n"),
            F.sum(d * arrest).cast("long").alias(f"{c}__a"),
            F.sum(d * domestic).cast("long").alias(f"{c}__d"),
        ]
    wide = with_weather.agg(*sums)
    args = ", ".join(f"'{c}', {c}__n, {c}__a, {c}__d" for c in CONDITIONS)
    rows = wide.select(F.expr(f"stack({len(CONDITIONS)}, {args}) as (condition, incidents, arrests, domestic)"))
    return rows.select(
        "condition",
        F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.coalesce("arrests", F.lit(0)).alias("arrests"),
        F.coalesce("domestic", F.lit(0)).alias("domestic"),
        F.try_divide(F.col("arrests").cast("double"), F.col("incidents").cast("double")).alias("arrest_rate"),
        F.try_divide(F.col("domestic").cast("double"), F.col("incidents").cast("double")).alias("domestic_rate"),
    )


def site_weather(weather: DataFrame, stations: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Weather rows of the stations named exactly ``site``; a code listed twice still
    selects each weather row once (semi-join)."""
    codes = stations.where(F.col("name") == site).select(F.col("code").alias("_code"))
    return weather.join(codes, F.col("station") == F.col("_code"), "left_semi")


def weather_day_conditions(weather: DataFrame) -> DataFrame:
    """One row per date of the given weather rows: each flag true when any row says so,
    clear when no row has any flag true."""
    d = date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return weather.groupBy(d.alias("event_date")).agg(
        *[F.coalesce(F.bool_or(F.col(f)), F.lit(False)).alias(f) for f in FLAGS],
        F.bool_and(~any_flag()).alias("clear"),
    )


def condition_day_rates(with_weather: DataFrame, weather: DataFrame, stations: DataFrame,
                        site: str = DEFAULT_SITE) -> DataFrame:
    """Incidents per day of each condition at the site's station."""
    days = weather_day_conditions(site_weather(weather, stations, site))
    day_counts = days.agg(*[F.count_if(F.col(c)).alias(c) for c in CONDITIONS])
    day_rows = day_counts.select(_stack([(c, c) for c in CONDITIONS], "condition", "days"))
    n = incidents_per_row(with_weather)
    inc = with_weather.agg(*[F.sum(F.col(f"{c}_delay") * n).alias(c) for c in CONDITIONS])
    inc_rows = inc.select(_stack([(c, c) for c in CONDITIONS], "condition", "incidents"))
    joined = day_rows.join(inc_rows, "condition")
    return joined.select(
        "condition",
        F.col("days").cast("long").alias("days"),
        F.coalesce(F.col("incidents"), F.lit(0)).cast("long").alias("incidents"),
        F.when(F.col("days") > 0, F.coalesce(F.col("incidents"), F.lit(0)) / F.col("days")).alias("per_day"),
    )


def temperature_band_counts(with_weather: DataFrame) -> DataFrame:
    """Incidents, rainy and clear incidents per ten-degree band of the day's mean temperature."""
    band = (F.floor(F.col("mean_temperature") / 10) * 10).cast("int").alias("band_low")
    n = incidents_per_row(with_weather)
    return with_weather.groupBy(band).agg(
        F.sum(n).alias("incidents"),
        F.sum(F.col("rain_delay") * n).alias("rainy"),
        F.sum(F.col("clear_delay") * n).alias("clear"),
    )


def top_blocks_by_condition(with_weather: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with most incidents under each condition (ties: block ascending).

    The rank filter lets Spark keep only the top rows per condition inside each task
    before the shuffle, so the ranking step sees at most ``k`` rows per task.
    """
    per_block = with_weather.where(F.col("block").isNotNull()).groupBy("block").agg(
        *[F.count_if(F.col(f"{c}_delay") == 1).alias(c) for c in CONDITIONS]
    )
    counts = per_block.select("block", _stack([(c, c) for c in CONDITIONS], "condition", "incidents")).where("incidents > 0")
    w = Window.partitionBy("condition").orderBy(F.col("incidents").desc(), F.col("block").asc())
    ranked = counts.withColumn("block_rank", F.row_number().over(w)).where(F.col("block_rank") <= k)
    return ranked.select("condition", "block_rank", "block", "incidents")


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Each month's total and clear share next to the previous calendar month's."""
    # Each month appears under its own number and under the next month's, where it is the previous one.
    m = monthly.select(
        "years", "months", "total_crime",
        (F.col("clear_total") / F.col("total_crime") * 100.0).alias("clear_pct"),
        F.posexplode(F.array(*[F.col("years") * 12 + F.col("months") + k for k in (0, 1)])).alias("_later", "_idx"),
    )

    def of(column: str, later: int) -> Column:
        return F.max(F.when(F.col("_later") == later, F.col(column)))

    j = m.groupBy("_idx").agg(
        of("years", 0).alias("years"), of("months", 0).alias("months"),
        of("total_crime", 0).alias("total_crime"), of("total_crime", 1).alias("prev_total"),
        of("clear_pct", 0).alias("clear_pct"), of("clear_pct", 1).alias("prev_clear_pct"),
    )
    return j.where(F.col("years").isNotNull()).select(
        "years", "months", "total_crime", "prev_total", "clear_pct", "prev_clear_pct",
        (F.col("clear_pct") - F.col("prev_clear_pct")).alias("clear_pct_change"),
    )


def rolling_30_day_counts(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day incident and rainy totals for each day with incidents.

    Each day's counts are spread to the ``days`` dates whose window contains it and summed
    per target date: a bounded fan-out followed by an aggregation, with no global window.
    Target dates that have no incidents of their own are left out.
    """
    spread = daily.select(
        F.posexplode(F.sequence(F.col("event_date"), F.date_add(F.col("event_date"), days - 1))).alias("age", "event_date"),
        F.col("total_crime").alias("t"),
        F.col("rain_total").alias("r"),
    )
    sums = spread.groupBy("event_date").agg(
        F.sum("t").cast("long").alias("window_total"), F.sum("r").cast("long").alias("window_rain"),
        F.min("age").alias("age"),
    )
    return sums.where(F.col("age") == 0).select(
        "event_date", "window_total", "window_rain",
        (F.col("window_rain") / F.col("window_total")).alias("rain_share"),
    )


def block_monthly_counts(cleaned: DataFrame) -> DataFrame:
    """Incidents and arrests per block and month over cleaned lines with a date and block."""
    d = F.try_to_date(F.col("new_happeddate"), "yyyy-MM-dd")
    rows = cleaned.where(F.col("new_happeddate").isNotNull() & F.col("block").isNotNull())
    return rows.groupBy(
        "block", F.year(d).alias("years"), F.month(d).alias("months")
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(is_true_text("arrest").cast("int")).cast("long").alias("arrests"),
    )


def monthly_weather_profile(weather: DataFrame, stations: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Monthly means and condition day counts at the site's station(s)."""
    w = site_weather(weather, stations, site)
    vis = F.when(F.col("meanvisibility") != 999.9, F.col("meanvisibility"))
    return w.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("meantemperature").alias("avg_temperature"),
        F.avg(vis).alias("avg_visibility"),
        F.avg("meanwindspeed").alias("avg_windspeed"),
        *[F.count_if(F.col(f)).alias(f"{f}_rows") for f in FLAGS],
        F.count_if(~any_flag()).alias("clear_rows"),
    )


def approx_distinct_blocks_by_month(with_weather: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct blocks per month (relative error about ``rsd``)."""
    return with_weather.groupBy("years", "months").agg(
        F.approx_count_distinct("block", rsd).cast("double").alias("distinct_blocks")
    )


def approx_daily_count_quantiles(daily: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median and 90th percentile of daily counts on days with each condition."""
    pairs = [(c, f"{c}_total") for c in CONDITIONS]
    rows = daily.select(_stack(pairs, "condition", "n")).where(F.col("n") >= 1)
    est = rows.groupBy("condition").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("n", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("n", 0.9, accuracy).cast("double").alias("p90"),
    )
    names = daily.sparkSession.createDataFrame([(c,) for c in CONDITIONS], "condition string")
    j = names.join(est, "condition", "left")
    return j.select("condition", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "p50", "p90")


def heavy_blocks(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Blocks holding at least ``min_share`` of cleaned incidents with a date and block.

    Counts are exact (a partial aggregation per block) and stored, so that their total
    needs no second scan of the incidents.
    """
    rows = cleaned.where(F.col("new_happeddate").isNotNull() & F.col("block").isNotNull())
    counts = checkpointed(rows.groupBy("block").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1  # without incidents there are no shares either
    share = F.col("n") / F.lit(float(total))
    return counts.where(share >= min_share).select("block", share.alias("est_share"))
