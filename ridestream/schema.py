"""The trip record: seventeen fields in a fixed order, as every feed carries them."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen trip fields in feed order with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("medallion", T.StringType()),
    ("hack_license", T.StringType()),
    ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()),
    ("trip_time_in_secs", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# A typed trip table adds its arrival number.
TAXI_TRIPS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)] + list(TRIP_SCHEMA.fields))

TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("kafka_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
