"""Daily incident volume from the day's weather and calendar (Spark ML).

The model predicts the deviation of a day's count from the training mean of its month of
year, with a regularized linear regression on weekday, month, condition flags and the
day's mean measures. The prediction is that month mean plus the learned deviation,
floored at zero. Training runs on the daily table with Spark ML's distributed solver.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.functions.dates import date_from_parts
from skyblotter.schemas import FLAGS

MEASURES = ("meantemperature", "meanvisibility", "meanwindspeed")


def day_weather_features(site_weather: DataFrame) -> DataFrame:
    """Per date: flags true if any row says so, means averaged ignoring NULL and 999.9."""
    d = date_from_parts(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return site_weather.groupBy(d.alias("event_date")).agg(
        *[F.coalesce(F.bool_or(F.col(f)), F.lit(False)).cast("double").alias(f) for f in FLAGS],
        *[F.avg(F.when(F.col(m) != 999.9, F.col(m))).alias(m) for m in MEASURES],
    )


def split_recent(daily: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Training and test dates: the last ``test_share`` of dates (at least one) are test."""
    n = daily.count()
    k = max(1, int(n * test_share))
    cutoff = daily.orderBy(F.col("event_date").desc()).limit(k).agg(F.min("event_date")).first()[0]
    return daily.where(F.col("event_date") < cutoff), daily.where(F.col("event_date") >= cutoff)


def daily_feature_rows(daily: DataFrame, features: DataFrame) -> DataFrame:
    """One row per date with incidents: label ``y`` and the day's weather features."""
    return daily.select("event_date", F.col("total_crime").cast("double").alias("y")).join(
        features, "event_date", "left"
    )


def fit_and_predict(rows: DataFrame, test_share: float = 0.2, reg_param: float = 1.0) -> DataFrame:
    """Train on the older dates of ``daily_feature_rows`` and predict the recent ones.

    The training steps run several small jobs over ``rows``; pass a stored table so they
    do not recompute the incident joins. Returns event_date, actual and predicted for
    every test date.
    """
    rows = rows.select(
        "*",
        F.weekday("event_date").alias("wd"),
        (F.month("event_date") - 1).alias("mo"),
    )
    train, test = split_recent(rows, test_share)
    month_mean = train.groupBy("mo").agg(F.avg("y").alias("base"))
    overall = train.agg(F.avg("y")).first()[0] or 0.0
    fill = {m: v for m, v in zip(MEASURES, train.agg(*[F.avg(m) for m in MEASURES]).first())}
    fill = {k: (v if v is not None else 0.0) for k, v in fill.items()}
    fill.update({f: 0.0 for f in FLAGS})

    def prepare(df):
        j = df.join(F.broadcast(month_mean), "mo", "left").fillna(fill)
        j = j.withColumn("base", F.coalesce(F.col("base"), F.lit(float(overall))))
        return j.withColumn("resid", F.col("y") - F.col("base"))

    enc = OneHotEncoder(inputCols=["wd", "mo"], outputCols=["wd_v", "mo_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["wd_v", "mo_v", *FLAGS, *MEASURES], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="resid", regParam=reg_param,
                          elasticNetParam=0.0, standardization=True)
    model = Pipeline(stages=[enc, vec, lr]).fit(prepare(train))
    scored = model.transform(prepare(test))
    return scored.select(
        "event_date",
        F.col("y").cast("long").alias("actual"),
        F.greatest(F.col("base") + F.col("prediction"), F.lit(0.0)).alias("predicted"),
    )
