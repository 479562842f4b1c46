"""Repair a published top-ten table after late trips, window by window.

A published table is a folder of versions.  A repair adds a version that holds only the windows it
changes, and readers take every window from the newest version that has it.  Windows that
did not change are neither rewritten nor moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.eventtime import window_bounds
from ridestream.plans import lateness, routes

VERSION = "version"
WINDOW = "window_start"


def publish(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as the next version of the table: whole windows that replace those of earlier versions."""
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{VERSION}=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    version = 1 + max((int(f.getPath().getName().split("=")[1]) for f in found), default=0)
    rows.write.mode("errorifexists").parquet(f"{folder}/{VERSION}={version}")
    return version


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The table as it stands: every window from the newest version that holds it."""
    rows = spark.read.parquet(folder)
    newest = rows.groupBy(WINDOW).agg(F.max(VERSION).alias(VERSION))
    return rows.join(newest, [WINDOW, VERSION], "left_semi").drop(VERSION)


def _by_window(rows: DataFrame, name: str) -> DataFrame:
    """The rows of each window as one sorted array; a ranking has few."""
    columns = [c for c in rows.columns if c != WINDOW]
    return rows.groupBy(WINDOW).agg(F.array_sort(F.collect_list(F.struct("rank", *[c for c in columns if c != "rank"]))).alias(name))


def changed_windows(correct: DataFrame, current: DataFrame) -> DataFrame:
    """The correct rows of all windows whose current rows differ or are missing."""
    both = _by_window(correct, "_correct").join(_by_window(current, "_current"), WINDOW, "left")
    changed = both.where(~F.col("_correct").eqNullSafe(F.col("_current"))).select(WINDOW)
    return correct.join(changed, WINDOW, "left_semi")


def top_routes_corrections(trips: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of ``top_routes_tumbling`` for the windows in which late trips change the ``current`` table.

    Only windows that a late trip fell into are counted again.
    """
    start, _ = window_bounds(F.col("dropoff_datetime"), routes.ROUTE_WINDOW)
    late = lateness.late_trips_dropped(trips).select(start.alias("_window")).distinct()
    affected = trips.withColumn("_window", start).join(late, "_window", "left_semi").drop("_window")
    return changed_windows(routes.top_routes_tumbling(affected), current)


def repair_top_routes(trips: DataFrame, folder: str) -> DataFrame:
    """Publish the corrections to the table in ``folder`` and return them as stored."""
    spark = trips.sparkSession
    version = publish(top_routes_corrections(trips, published(spark, folder)), folder)
    return spark.read.parquet(f"{folder}/{VERSION}={version}")


_ON_TIME = """(SELECT * FROM taxi_trips WHERE seq NOT IN (SELECT seq FROM ({late})))"""

TOP_ROUTES_CORRECTIONS_SQL = f"""
WITH correct AS ({routes.TOP_ROUTES_TUMBLING_SQL}),
current AS ({routes.TOP_ROUTES_TUMBLING_SQL.replace("FROM taxi_trips", "FROM " + _ON_TIME.format(late=lateness.LATE_TRIPS_DROPPED_SQL))}),
changed AS (
  SELECT window_start FROM (SELECT * FROM correct EXCEPT SELECT * FROM current)
  UNION SELECT window_start FROM (SELECT * FROM current EXCEPT SELECT * FROM correct))
SELECT * FROM correct WHERE window_start IN (SELECT window_start FROM changed)"""
