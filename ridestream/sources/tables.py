"""Read the trip feeds from a folder of Parquet tables.

Only the columns a job asks for are read; Catalyst pushes the projection and
any filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The three raw feeds: typed trip records, topic messages and dropped file lines.
TAXI_TRIPS = "taxi_trips"
TRIP_LINES = "trip_lines"
TRIP_FILES = "trip_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip feed (``seq`` and the seventeen trip fields)."""
    return read_table(spark, data_dir, TAXI_TRIPS)


def timed(trips: DataFrame) -> DataFrame:
    """Add event time ``t`` (the drop-off instant) and drop rows without one."""
    return trips.where(F.col("dropoff_datetime").isNotNull()).withColumn("t", F.col("dropoff_datetime"))
