"""Late trip records: rows that arrive more than an hour behind the latest drop-off seen.

In arrival order (``seq``), a row is late when its drop-off lies more than the
allowed delay before the largest drop-off of all earlier rows.  Streams drop
such rows; this report lists them, with how far behind they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, MICROS_PER_SECOND, micros, window_bounds
from ridestream.operators.sequence import Running, running

ALLOWED_DELAY = HOUR
# Rows per slice of arrival numbers when the running maximum is stitched together.
SEQ_SLICE = 1 << 20


def with_latest_before(trips: DataFrame, seq_slice: int = SEQ_SLICE) -> DataFrame:
    """Add ``latest_before``: the largest drop-off of the rows that arrived earlier."""
    rows = trips.where(F.col("dropoff_datetime").isNotNull())
    return running(rows, [], [Running("latest_before", "max", F.col("dropoff_datetime"))],
                   order=("seq",), slice_by=F.floor(F.col("seq") / seq_slice).cast("long"),
                   exclusive=True)


def late_flag(delay_micros: int = ALLOWED_DELAY) -> F.Column:
    return (micros(F.col("latest_before")) - micros(F.col("dropoff_datetime"))) > delay_micros


def late_trips_dropped(trips: DataFrame, delay_micros: int = ALLOWED_DELAY) -> DataFrame:
    """The late rows: ``seq, medallion, dropoff_datetime, behind_secs``."""
    rows = with_latest_before(trips.select("seq", "medallion", "dropoff_datetime"))
    return rows.where(late_flag(delay_micros)).select(
        "seq", "medallion", "dropoff_datetime",
        (F.unix_seconds(F.col("latest_before")) - F.unix_seconds(F.col("dropoff_datetime")))
        .alias("behind_secs"))


def late_trips_by_hour(trips: DataFrame, delay_micros: int = ALLOWED_DELAY) -> DataFrame:
    """Per UTC hour of drop-off: trips, late trips and how far behind rows arrived.

    ``behind`` is how far a row's drop-off lies behind the newest drop-off
    that arrived before it (0 when it is the newest).  The median and the
    99th percentile (approximate, within 0.1 % of rank) show how long a
    watermark delay would have to be to keep most rows; the maximum and
    the count of rows beyond the allowed delay show what it drops today.
    """
    rows = with_latest_before(trips.select("seq", "dropoff_datetime"))
    behind = F.greatest(F.coalesce(F.unix_seconds("latest_before") - F.unix_seconds("dropoff_datetime"),
                                   F.lit(0)), F.lit(0))
    start, end = window_bounds(F.col("dropoff_datetime"), HOUR)
    return (rows.select(start.alias("hour_start"), end.alias("hour_end"), behind.alias("behind"),
                        F.coalesce(late_flag(delay_micros), F.lit(False)).alias("late"))
            .groupBy("hour_start", "hour_end")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("late").cast("long")).alias("late_trips"),
                 F.percentile_approx("behind", 0.5, 1000).cast("long").alias("median_behind_secs"),
                 F.percentile_approx("behind", 0.99, 1000).cast("long").alias("p99_behind_secs"),
                 F.max("behind").cast("long").alias("max_behind_secs")))


def lag_counts(rows: DataFrame, delay_micros: int = ALLOWED_DELAY) -> DataFrame:
    """How many trips of each drop-off hour arrived how many seconds behind: ``hour_start, lag, n, late``.

    ``rows`` carry ``latest_before``.  Counts of several parts of the input may be added up.
    """
    lag = F.floor((micros(F.col("latest_before")) - micros(F.col("dropoff_datetime"))) / MICROS_PER_SECOND)
    return rows.select(
        window_bounds(F.col("dropoff_datetime"), HOUR)[0].alias("hour_start"),
        F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).cast("long").alias("lag"),
        F.coalesce(late_flag(delay_micros), F.lit(False)).cast("long").alias("late")
    ).groupBy("hour_start", "lag").agg(F.count("*").alias("n"), F.sum("late").alias("late"))


def lag_report(counts: DataFrame) -> DataFrame:
    """Exact lateness figures per hour from its lag counts.

    The median and the 99th percentile are the smallest lags that half and 99 % of the hour's trips do not exceed.
    """
    hour = Window.partitionBy("hour_start")
    ranked = counts.select("*", F.sum("n").over(hour).alias("_all"), F.sum("n").over(hour.orderBy("lag")).alias("_upto"))

    def reached(percent: int) -> Column:
        return F.min(F.when(100 * F.col("_upto") >= percent * F.col("_all"), F.col("lag")))

    return ranked.groupBy("hour_start").agg(
        F.sum("n").alias("trips"), F.sum("late").alias("late_trips"), reached(50).alias("median_lag_secs"),
        reached(99).alias("p99_lag_secs"), F.max("lag").alias("max_lag_secs"))


def on_time(trips: DataFrame, delay_micros: int = ALLOWED_DELAY) -> DataFrame:
    """The rows a stream keeps: timed and not late."""
    rows = with_latest_before(trips)
    return rows.where(~F.coalesce(late_flag(delay_micros), F.lit(False))).drop("latest_before")


LATE_TRIPS_DROPPED_SQL = """
SELECT seq, medallion, dropoff_datetime, behind_secs FROM (
  SELECT seq, medallion, dropoff_datetime,
         epoch(max(dropoff_datetime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT
           - epoch(dropoff_datetime)::BIGINT AS behind_secs
  FROM taxi_trips WHERE dropoff_datetime IS NOT NULL)
WHERE behind_secs > 3600"""
