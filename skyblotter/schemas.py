"""Schemas and the fixed vocabulary shared by every layer."""

from pyspark.sql import types as T

# The six weather flags, in the order the daily history and the messages carry them.
FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")
# The seven conditions in report order: clear first, then the six flags.
CONDITIONS = ("clear",) + FLAGS
# The eight monthly counters in table order.
COUNTERS = ("total_crime",) + tuple(f"{f}_total" for f in FLAGS) + ("clear_total",)

# Site code that every cleaned incident is tagged with.
DEFAULT_SITE = "ORD"

# The 23 positional fields of the incident export, all read as text.
RAW_INCIDENT_FIELDS = (
    "unuse", "id", "casenumber", "happeddate", "block", "iucr", "primarytype",
    "description", "location", "arrest", "domestic", "beat", "district", "ward",
    "community", "fbicode", "xcoordinate", "ycoordinate", "year", "updatedate",
    "latitude", "longitude", "latlong",
)
RAW_INCIDENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_INCIDENT_FIELDS])

# Incident fields converted to small integers during cleaning.
SMALLINT_FIELDS = ("beat", "district", "ward", "community", "fbicode", "year")

# Incident columns carried past the station join (the five coordinate columns, unuse,
# iucr, year and updatedate are dropped there).
CARRIED_INCIDENT_FIELDS = (
    "id", "casenumber", "new_happeddate", "block", "primarytype", "description",
    "location", "arrest", "domestic", "beat", "district", "ward", "community",
    "fbicode", "cityname",
)

STATION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("year", T.ShortType()),
        T.StructField("month", T.ByteType()),
        T.StructField("day", T.ByteType()),
        T.StructField("meantemperature", T.DoubleType()),
        T.StructField("meanvisibility", T.DoubleType()),
        T.StructField("meanwindspeed", T.DoubleType()),
    ]
    + [T.StructField(f, T.BooleanType()) for f in FLAGS]
)

# A message topic as the stream source delivers it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),  # as stored, in no time zone
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

FORM_POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("form", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FLAGS]
)

STORE_CELL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version_ts", T.TimestampNTZType()),
])

# Station observations as they are received, in the station's local time.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("indicators", T.StringType()),
])

# The monthly counts table, as written and read back by the batch layer.
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("years", T.IntegerType()), T.StructField("months", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)

# The keyed serving table: one row per month key.
SERVING_SCHEMA = T.StructType(
    [T.StructField("yearsmonth", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)
