"""Streaming ingest of the trip topic, and the four-sink job that decodes it once.

Topic messages are decoded with the strict batch decoder (pure column
expressions, so they run unchanged on a stream).  Decoded trips and rejected
messages go to two Parquet file sinks; their logs and the queries'
checkpoints make each message land exactly once across stops and restarts.
Null and blank messages land nowhere.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.schema import TRIP_COLUMNS, TRIP_SCHEMA
from ridestream.sources import codec
from ridestream.sources.files import number_lines, trip_files_stream
from ridestream.streaming import pipeline
from ridestream.streaming import questions as Q
from ridestream.streaming.incremental import FinalRows
from ridestream.streaming.late import write_batch_partition

FILE_TRIPS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                                  *TRIP_SCHEMA.fields])
POSITION = ["msg_id", "kafka_partition", "kafka_offset", "kafka_ts"]


def decoded_trips(messages: DataFrame) -> DataFrame:
    """Typed trips of a message stream, keyed by ``seq = msg_id``."""
    return codec.decoded(messages, "msg_value", POSITION).withColumnRenamed("msg_id", "seq")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail decoding, with reason and first failing field."""
    return codec.rejected(messages, "msg_value", ["msg_id", "msg_value"])


def ingest_topic(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Land decoded trips in ``work/trips`` and quarantine bad messages in ``work/quarantine``.

    Returns the landed trip table.
    """
    trips = decoded_trips(messages)
    pipeline.run_to_end(trips, f"{work}/_checkpoints/trips", sink=f"{work}/trips")
    pipeline.run_to_end(rejected_messages(messages), f"{work}/_checkpoints/quarantine",
                        sink=f"{work}/quarantine")
    return pipeline.read_sink(spark, f"{work}/trips", trips.schema)


class LandTripFiles:
    """``foreachBatch`` function: lines of dropped files to a trip table and a quarantine table, decoded once."""

    def __init__(self, work: str):
        self.trips, self.quarantine = f"{work}/trips", f"{work}/quarantine"

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist(StorageLevel.DISK_ONLY)
        decoded = codec.decode(number_lines(lines), "line").persist(StorageLevel.DISK_ONLY)
        try:
            write_batch_partition(decoded.where(F.col("status") == codec.OK).select("file_name", "line_no", *TRIP_COLUMNS),
                                  self.trips, batch_id)
            write_batch_partition(decoded.where(F.col("status") == codec.REJECT)
                                  .select("file_name", "line_no", "line", "reason", "field"), self.quarantine, batch_id)
        finally:
            decoded.unpersist()
            lines.unpersist()


def ingest_trip_files(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Load the CSV trip files that landed in ``folder`` since the last call; returns the trip table ``work/trips``.

    Bad lines are in ``work/quarantine`` with the reason.
    """
    pipeline.run_to_end(trip_files_stream(spark, folder, files_per_batch=files_per_batch),
                        f"{work}/_checkpoints/files", batch_function=LandTripFiles(work))
    return pipeline.read_sink(spark, f"{work}/trips", FILE_TRIPS_SCHEMA)


def _text(df: DataFrame, key: list, value) -> DataFrame:
    """``(key,value)`` lines as the result logs print pairs."""
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *key), F.lit(","), value.cast("string"),
                              F.lit(")")).alias("value"))


def four_sinks(spark: SparkSession, messages: DataFrame, work: str, last: bool = False) -> DataFrame:
    """Decode the topic once, then feed four questions to four text folders.

    The decoded trips pass the late split once; top routes per window, idle
    alerts, best driver per window and running route tips each read the
    on-time table and append text lines to their folder (route tips through
    a staged micro-batch step).  With ``last`` no message will follow, and the
    windows still open are written too.  Returns ``question, line`` for everything written.
    """
    trips = decoded_trips(messages).select("seq", *TRIP_COLUMNS)
    on_time, _ = pipeline.split_late(spark, trips, work, last)
    stream = pipeline.on_time_stream(spark, on_time)
    route = [F.col(c).cast("string") for c in ("start_cell_x", "start_cell_y", "ending_cell_x", "ending_cell_y")]
    tips_stage, tips_state = f"{work}/stages/route_tips", f"{work}/state/route_tips"
    prepare, make, schema = pipeline.MICRO_BATCH["route_tips_running"]
    pipeline.run_to_end(stream, f"{work}/_checkpoints/route_tips_stage",
                        batch_function=FinalRows(tips_state, prepare, make(tips_stage, f"{tips_state}/carry")))
    staged = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    tips = spark.readStream.schema(staged).parquet(tips_stage)
    outputs = {
        "top_routes": _text(Q.top_routes_tumbling(stream),
                            [F.col("window_start").cast("string"), F.col("rank").cast("string"), *route],
                            F.col("n_trips")),
        "idle_alerts": Q.idle_sum_alerts(stream).select(
            F.concat_ws(" ", F.col("window_start").cast("string"), F.col("message")).alias("value")),
        "best_driver": _text(Q.top_driver_per_window(stream),
                             [F.col("window_start").cast("string"), F.col("medallion")], F.col("tips")),
        "route_tips": _text(tips, [F.col("seq").cast("string"), *route], F.col("total_tips")),
    }
    frames = []
    for name, lines in outputs.items():
        folder = f"{work}/text/{name}"
        query = (lines.writeStream.format("text").outputMode("append")
                 .option("checkpointLocation", f"{work}/_checkpoints/text_{name}")
                 .trigger(availableNow=True).start(folder))
        query.awaitTermination()
        frames.append(spark.read.text(folder).select(F.lit(name).alias("question"), F.col("value").alias("line")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
