"""Split a trip stream into on-time rows and late rows, exactly by arrival order.

A row is late when its drop-off lies more than the allowed delay before the
largest drop-off of all rows that arrived before it (smaller ``seq``).  Spark's
watermark only moves between micro-batches, so the rule is applied per row in
``foreachBatch``: within a batch the running maximum over ``seq`` is computed
with the distributed prefix of :func:`ridestream.operators.sequence.running`,
and the maximum of all earlier batches is carried in a small table keyed by
batch id.  A retried batch reads the carried value of the batches before it
and rewrites only its own partitions, so it counts nothing twice.

Downstream stateful queries read the on-time table as a stream with a
watermark delay one second longer than the allowed delay, so Spark never
drops a row this split has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.functions.eventtime import HOUR
from ridestream.plans.lateness import SEQ_SLICE, late_flag
from ridestream.operators.sequence import Running, running

BATCH = "batch_id"


def batches_before(spark, folder: str, batch_id: int) -> DataFrame | None:
    """The rows that earlier batches committed to ``folder``; None when there is no batch yet.

    Any failure to read what exists is raised: taking it for an empty start would
    silently reset the state.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{BATCH}=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return None
    return spark.read.parquet(folder).where(F.col(BATCH) < batch_id)


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch_id`` of ``folder``, replacing a retried attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(folder))


class NewestSeen:
    """The largest drop-off of all earlier arrivals, carried from batch to batch in ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def before(self, spark, batch_id: int):
        past = batches_before(spark, self.folder, batch_id)
        if past is None:
            return None
        last = past.orderBy(F.desc(BATCH)).limit(1).select("latest").collect()
        return last[0][0] if last else None

    def compare(self, batch: DataFrame, before) -> DataFrame:
        """The timed rows of a batch with ``latest_before``, the largest drop-off that arrived before each."""
        timed = batch.where(F.col("dropoff_datetime").isNotNull())
        rows = running(timed, [], [Running("latest_before", "max", F.col("dropoff_datetime"))],
                       order=("seq",), slice_by=F.floor(F.col("seq") / SEQ_SLICE).cast("long"),
                       exclusive=True)
        return rows if before is None else rows.withColumn(
            "latest_before", F.greatest(F.col("latest_before"), F.lit(before).cast(T.TimestampType())))

    def extend(self, batch: DataFrame, before, batch_id: int):
        """Carry on with the drop-offs of a batch; returns the largest so far."""
        newest = batch.agg(F.max("dropoff_datetime")).collect()[0][0]
        latest = max([v for v in (before, newest) if v is not None], default=None)
        write_batch_partition(batch.sparkSession.createDataFrame([(latest,)], "latest timestamp"), self.folder, batch_id)
        return latest


class LateSplit:
    """``foreachBatch`` function: on-time rows to ``on_time``, late rows to ``late``.

    ``carried`` keeps one row per batch: the largest drop-off seen up to and
    including that batch.
    """

    def __init__(self, on_time: str, late: str, carried: str, delay_micros: int = HOUR):
        self.on_time, self.late, self.seen = on_time, late, NewestSeen(carried)
        self.delay = delay_micros

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.seen.before(batch.sparkSession, batch_id)
        rows = self.seen.compare(batch, before)
        rows = rows.withColumn("_late", F.coalesce(late_flag(self.delay), F.lit(False))).cache()
        try:
            write_batch_partition(rows.where(~F.col("_late")).drop("_late", "latest_before"),
                             self.on_time, batch_id)
            write_batch_partition(rows.where(F.col("_late")).select(
                "seq", "medallion", "dropoff_datetime",
                (F.unix_seconds("latest_before") - F.unix_seconds("dropoff_datetime")).alias("behind_secs")),
                self.late, batch_id)
            self.seen.extend(rows, before, batch_id)
        finally:
            rows.unpersist()
