"""Fleet-wide running state on a stream: the rolling tip fit.

It depends on one order over the whole fleet, so it runs in
``foreachBatch``: each micro-batch is processed with the distributed batch
operators, and the carry (the last rows of the regression window and the rows
not yet final) is kept in tables keyed by batch id.  A
retried batch reads the carry of the batches before it and rewrites only its
own partitions, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, micros
from ridestream.operators.regression import numbered
from ridestream.plans.forecast import INPUTS, eligible, fitted_trips
from ridestream.streaming.late import BATCH, batches_before, write_batch_partition


def _latest_before(spark, folder: str, batch_id: int) -> DataFrame | None:
    """The carry written by the newest batch before ``batch_id``, or None."""
    past = batches_before(spark, folder, batch_id)
    if past is None:
        return None
    newest = past.agg(F.max(BATCH)).collect()[0][0]
    if newest is None:
        return None
    return past.where(F.col(BATCH) == newest).drop(BATCH)


class RollingForecast:
    """Rolling tip regression and forecast over the on-time stream.

    Rows become final once the newest drop-off seen is more than the allowed
    delay past them: no row that could precede them can still arrive.  Final
    rows are numbered after the rows before; every 15th is refitted over the
    last ``max_rows`` final rows, which the carry retains across batches with
    the rows still waiting to become final.
    """

    def __init__(self, out: str, carry: str, every: int = 15, max_rows: int = 25_000,
                 delay_micros: int = HOUR):
        self.out, self.carry = out, carry
        self.every, self.max_rows, self.delay = every, max_rows, delay_micros

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = ["seq", "t", "medallion", *INPUTS]
        rows = eligible(batch)
        prev = _latest_before(spark, f"{self.carry}/rows", batch_id)
        info = _latest_before(spark, f"{self.carry}/info", batch_id)
        count0, newest0 = (0, None) if info is None else tuple(info.first())
        newest_now = batch.agg(F.max("dropoff_datetime")).collect()[0][0]
        newest = max([v for v in (newest0, newest_now) if v is not None], default=None)
        fresh = rows.select(*cols, F.lit(None).cast("long").alias("k"))
        pool = fresh if prev is None else prev.select(*cols, "k").unionByName(fresh)
        if newest is None:
            return
        limit = F.lit(newest).cast("timestamp")
        final = F.col("k").isNull() & ((micros(limit) - micros(F.col("t"))) >= self.delay)
        done = pool.where(final)
        added = numbered(done.drop("k")).withColumn("k", F.col("k") + F.lit(count0))
        window = pool.where(F.col("k").isNotNull()).unionByName(added).cache()
        try:
            # The rows kept from earlier batches give the new ones their windows; their own fits are done.
            write_batch_partition(fitted_trips(window, self.every, self.max_rows, above=count0), self.out, batch_id)
            total = count0 + window.where(F.col("k") > count0).count()
            keep_from = total - self.max_rows
            kept = window.where(F.col("k") > keep_from).unionByName(
                pool.where(F.col("k").isNull() & ~final))
            write_batch_partition(kept, f"{self.carry}/rows", batch_id)
            info_row = spark.createDataFrame([(total, newest)], "k long, newest timestamp")
            write_batch_partition(info_row, f"{self.carry}/info", batch_id)
        finally:
            window.unpersist()
