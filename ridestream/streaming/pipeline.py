"""Run the streaming questions: source, late split, stateful stages, file sinks.

A job is a chain of streaming queries, each with its own checkpoint below the
job's work folder:

1. the trip source (Kafka in production, or a folder of trip files) feeds the
   late split, which writes on-time rows and late rows to two tables;
2. the question reads the on-time table as a file stream.  Windowed questions
   append to a Parquet file sink, whose log makes each batch visible once;
   ordered per-key questions run per micro-batch on the rows that became final
   (:mod:`ridestream.streaming.incremental`) and write one partition per batch.

Questions with two stateful steps that Spark cannot chain in one query stage
their intermediate results in a table between queries.  Every query is
restartable from its checkpoint; a restart neither loses nor repeats input.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridestream.functions.eventtime import FLEET_SLICE, slice_of
from ridestream.functions.grid import GRID_300
from ridestream.operators.sequence import Running, running
from ridestream.schema import TAXI_TRIPS_SCHEMA, TRIP_LINES_SCHEMA
from ridestream.streaming import microbatch as M
from ridestream.streaming import questions as Q
from ridestream.streaming.incremental import FinalRows, TopOfStream, committed_before, newest_partition, partition_at
from ridestream.streaming.late import LateSplit, write_batch_partition
from ridestream.streaming.statetable import written_batches

ON_TIME_SCHEMA = T.StructType(list(TAXI_TRIPS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def _parquet_stream(spark: SparkSession, schema: T.StructType, folder: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files landing in ``folder``; a micro-batch takes all that wait, or the oldest ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(folder)


def trip_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed trip records dropped as Parquet files into ``folder``."""
    return _parquet_stream(spark, TAXI_TRIPS_SCHEMA, folder, files_per_batch)


def topic_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Topic messages (``trip_lines`` layout) landed as Parquet files into ``folder``."""
    return _parquet_stream(spark, TRIP_LINES_SCHEMA, folder, files_per_batch)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       partitions: list[int] | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Messages of all partitions of a Kafka topic, to be landed by :class:`LandMessages` (needs the Kafka connector).

    ``partitions`` reads only those partitions of the topic.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if partitions is None:
        reader = reader.option("subscribe", topic)
    else:
        reader = reader.option("assign", json.dumps({topic: list(partitions)}))
    raw = reader.option("startingOffsets", starting_offsets).load()
    return raw.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"))


class LandMessages:
    """``foreachBatch`` function: land topic messages in ``folder``/messages, numbered by arrival.

    ``msg_id`` goes by the broker's time, then by partition and offset, and carries on from batch to batch.  It is
    unique, and rises with the offset inside a partition whose broker times do.
    """

    def __init__(self, folder: str):
        self.messages, self.landed = f"{folder}/messages", f"{folder}/landed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = partition_at(spark, self.landed, committed_before(spark, self.landed, batch_id))
        before = 0 if previous is None else previous.first()[0]
        numbered = running(batch, [], [Running("_n", "count", F.lit(1))], order=("kafka_ts", "kafka_partition", "kafka_offset"),
                           slice_by=slice_of(F.col("kafka_ts"), FLEET_SLICE))
        write_batch_partition(numbered.select((F.col("_n") + before).alias("msg_id"), *batch.columns), self.messages, batch_id)
        write_batch_partition(spark.createDataFrame([(before + batch.count(),)], "landed long"), self.landed, batch_id)


def start(stream: DataFrame, checkpoint: str, *, sink: str | None = None, batch_function: Callable | None = None,
          every: str | None = None) -> StreamingQuery:
    """Start a query; the checkpoint keeps its progress.

    With ``every`` (such as ``"30 seconds"``) it runs at that interval until it is stopped; otherwise it
    processes everything available now and ends.
    """
    when = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**when)
    if batch_function is not None:
        return writer.foreachBatch(batch_function).start()
    return writer.format("parquet").outputMode("append").start(sink)


def run_to_end(stream: DataFrame, checkpoint: str, *, sink: str | None = None,
               batch_function: Callable | None = None) -> None:
    """Process everything available now, then stop."""
    query = start(stream, checkpoint, sink=sink, batch_function=batch_function)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def close_input(spark: SparkSession, on_time: str) -> None:
    """End the on-time table: one row beyond all time makes every window close and every row final.

    The row has a place and a time, so that no question's filter holds it back, but its own window never closes and
    it never becomes final.
    """
    done = written_batches(spark, on_time)
    if done:
        longitude, latitude = GRID_300.centre()
        known = {"seq": (1 << 63) - 1, "medallion": "", "pickup_datetime": Q.END, "dropoff_datetime": Q.END,
                 "pickup_longitude": longitude, "pickup_latitude": latitude,
                 "dropoff_longitude": longitude, "dropoff_latitude": latitude}
        row = spark.range(1).select(*[F.lit(known.get(f.name)).cast(f.dataType).alias(f.name) for f in TAXI_TRIPS_SCHEMA])
        write_batch_partition(row, on_time, done[-1] + 1)


def split_late(spark: SparkSession, source: DataFrame, work: str, last: bool = False) -> tuple[str, str]:
    """Run the late split over ``source``; returns the on-time and late table folders.

    With ``last`` no input will follow, and the on-time table is closed.
    """
    on_time, late = f"{work}/on_time", f"{work}/late"
    run_to_end(source, f"{work}/_checkpoints/late_split",
               batch_function=LateSplit(on_time, late, f"{work}/late_split_state"))
    if last:
        close_input(spark, on_time)
    return on_time, late


def on_time_stream(spark: SparkSession, on_time: str) -> DataFrame:
    return spark.readStream.schema(ON_TIME_SCHEMA).parquet(on_time).drop("batch_id")


# Questions that are one streaming query with Spark's stateful operators.
SINGLE_STAGE = {
    "daily_tips": Q.daily_tips,
    "top_driver_per_window": Q.top_driver_per_window,
    "top_driver_per_day": Q.top_driver_per_day,
    "route_keys": Q.route_keys,
    "route_max_tip_per_batch": Q.route_max_tip_per_batch,
    "top_routes_tumbling": Q.top_routes_tumbling,
    "top_routes_hopping": Q.top_routes_hopping,
    "idle_sum_alerts": Q.idle_sum_alerts,
}


# The same two questions with per-key state instead: each key's rows are
# answered as soon as the watermark passes them, but a hot key's rows of one
# micro-batch meet in one task.
KEYED_STATE = {
    "congested_areas": Q.congested_areas,
    "taxis_without_pickup": Q.taxis_without_pickup,
}

# Ordered per-key questions run per micro-batch with the batch operators:
# name -> (prepare rows, make the step from (sink, carry folder), output schema).
MICRO_BATCH = M.QUESTIONS
PROFIT_STAGES = M.PROFIT_STAGES

def question_names() -> list[str]:
    """Names accepted by :func:`run_question`."""
    return sorted({*SINGLE_STAGE, *MICRO_BATCH, "area_profitability", "tip_forecast", "best_driver_day_overall"})


FORECAST_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("medallion", T.StringType()),
                                T.StructField("forecast", T.DoubleType())])


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | str, keep_batch: bool = False) -> DataFrame:
    """A sink folder read with its known schema; empty when nothing was ever written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(sink)
    return rows if keep_batch else rows.drop("batch_id")


def run_question(spark: SparkSession, name: str, source: DataFrame, work: str,
                 keyed_state: bool = False, last: bool = False) -> DataFrame:
    """Run streaming question ``name`` over everything available in ``source``; return its sink.

    Windows and rows that later trips could still change wait for the next call.  With ``last`` no input will
    follow, and they are answered too.
    ``keyed_state`` answers the rising chains and the no-pickup rule with
    per-key state rather than per micro-batch.
    """
    from ridestream.streaming.fleet import RollingForecast

    on_time, _ = split_late(spark, source, work, last)
    sink = f"{work}/results/{name}"
    if keyed_state and name in KEYED_STATE:
        result = KEYED_STATE[name](on_time_stream(spark, on_time))
        run_to_end(result, f"{work}/_checkpoints/{name}", sink=sink)
        schema = result.schema
    elif name in SINGLE_STAGE:
        result = SINGLE_STAGE[name](on_time_stream(spark, on_time))
        run_to_end(result, f"{work}/_checkpoints/{name}", sink=sink)
        schema = result.schema
    elif name in MICRO_BATCH:
        prepare, make, schema = MICRO_BATCH[name]
        state = f"{work}/state/{name}"
        run_to_end(on_time_stream(spark, on_time), f"{work}/_checkpoints/{name}",
                   batch_function=FinalRows(state, prepare, make(sink, f"{state}/carry")))
        if name in M.LATEST_ONLY:
            latest = newest_partition(spark, sink)
            top = spark.createDataFrame([], schema) if latest is None else latest
            return top.select("rank", *[c for c in schema.fieldNames() if c != "rank"])
    elif name == "area_profitability":
        schema = _area_profitability(spark, on_time, work, sink)
    elif name == "best_driver_day_overall":
        daily = Q.daily_tips(on_time_stream(spark, on_time))
        run_to_end(daily, f"{work}/_checkpoints/daily_tips", sink=f"{work}/stages/daily_tips")
        days = spark.readStream.schema(daily.schema).parquet(f"{work}/stages/daily_tips")
        order = [F.desc("tips"), F.asc("medallion"), F.asc("window_start")]
        run_to_end(days, f"{work}/_checkpoints/{name}",
                   batch_function=TopOfStream(sink, f"{work}/state/{name}", order, 1))
        best = newest_partition(spark, sink)
        return spark.createDataFrame([], daily.schema) if best is None else best.select(*daily.columns)
    elif name == "tip_forecast":
        run_to_end(on_time_stream(spark, on_time), f"{work}/_checkpoints/{name}",
                   batch_function=RollingForecast(sink, f"{work}/forecast_state"))
        schema = FORECAST_SCHEMA
    else:
        raise KeyError(name)
    return read_sink(spark, sink, schema)


def _area_profitability(spark: SparkSession, on_time: str, work: str, sink: str) -> T.StructType:
    """Four staged queries: profit rows, empty events, empty counts, then the timed join."""
    stage, state = f"{work}/stages", f"{work}/state/area_profitability"
    for name, (prepare, make) in PROFIT_STAGES.items():
        run_to_end(on_time_stream(spark, on_time), f"{work}/_checkpoints/{name}",
                   batch_function=FinalRows(f"{state}/{name}", prepare, make(f"{stage}/{name}", f"{state}/{name}/carry")))
    events = spark.readStream.schema(M.EVENTS_SCHEMA).parquet(f"{stage}/empty")
    run_to_end(events, f"{work}/_checkpoints/empty_counts",
               batch_function=FinalRows(f"{state}/empty_counts", M.event_rows,
                                        M.empty_counts(f"{stage}/empty_counts", f"{state}/empty_counts/carry"),
                                        delay_micros=0, time_col="t"))
    profit = spark.readStream.schema(M.PROFIT_SCHEMA).parquet(f"{stage}/profit").drop("batch_id")
    counts = spark.readStream.schema(M.COUNTS_SCHEMA).parquet(f"{stage}/empty_counts").drop("batch_id")
    joined = Q.profitability(profit, counts)
    run_to_end(joined, f"{work}/_checkpoints/profitability", sink=sink)
    return joined.schema
