"""The hourly lateness report on a stream, to size the watermark delay while it runs.

Every micro-batch adds to counts of how far behind the trips of each hour arrived.  Counts can be added up, so
the percentiles are exact however the input is cut.  An hour's row is written once the
newest drop-off is past it by the allowed delay, and again whenever a late trip still changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, micros
from ridestream.plans.lateness import lag_counts, lag_report
from ridestream.streaming.late import BATCH, NewestSeen, write_batch_partition
from ridestream.streaming.pipeline import read_sink, run_to_end
from ridestream.streaming.statetable import StateTable, written_batches

REPORT_SCHEMA = ("hour_start timestamp, trips bigint, late_trips bigint, median_lag_secs bigint, p99_lag_secs bigint, "
                 "max_lag_secs bigint, batch_id bigint")


class HourlyLateness:
    """``foreachBatch`` function that keeps the report below ``folder`` up to date."""

    def __init__(self, folder: str, delay_micros: int = HOUR):
        self.report, self.delay = f"{folder}/report", delay_micros
        self.seen = NewestSeen(f"{folder}/newest")
        self.counts = StateTable(f"{folder}/lags", ["hour_start", "lag"], {"n": F.sum("n"), "late": F.sum("late")})

    def _closed(self, newest):
        """Whether an hour lies behind ``newest`` by more than the allowed delay."""
        if newest is None:
            return F.lit(False)
        return micros(F.col("hour_start")) + HOUR + self.delay <= micros(F.lit(newest).cast("timestamp"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.seen.before(spark, batch_id)
        changes = lag_counts(self.seen.compare(batch.select("seq", "dropoff_datetime"), before), self.delay).cache()
        try:
            self.counts.add(changes, batch_id)
            latest = self.seen.extend(batch, before, batch_id)
            counts = self.counts.before(spark, batch_id + 1)
            if counts is not None:
                touched = changes.select("hour_start").distinct().withColumn("_touched", F.lit(True))
                due = counts.where(self._closed(latest)).join(touched, "hour_start", "left").where(
                    F.col("_touched") | ~self._closed(before)).drop("_touched")
                write_batch_partition(lag_report(due), self.report, batch_id)
        finally:
            changes.unpersist()

    def close(self, spark: SparkSession) -> None:
        """Write the rows of the hours still open, when no more input will come."""
        done = written_batches(spark, self.seen.folder)
        counts = self.counts.before(spark)
        if counts is not None:
            open_hours = counts.where(~self._closed(self.seen.before(spark, done[-1] + 1)))
            write_batch_partition(lag_report(open_hours), self.report, done[-1] + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        """The report: the last row written for each hour."""
        rows = read_sink(spark, self.report, REPORT_SCHEMA, keep_batch=True)
        columns = [c for c in rows.columns if c not in ("hour_start", BATCH)]
        last = rows.groupBy("hour_start").agg(F.max_by(F.struct(*columns), BATCH).alias("_last"))
        return last.select("hour_start", "_last.*")


def late_trips_by_hour(spark: SparkSession, trips: DataFrame, work: str, last: bool = False) -> DataFrame:
    """Bring the report below ``work`` up to date with everything available in ``trips``.

    With ``last`` the input is at its end and all hours are closed.
    """
    report = HourlyLateness(work)
    run_to_end(trips, f"{work}/_checkpoints/lateness", batch_function=report)
    if last:
        report.close(spark)
    return report.read(spark)
