"""Batch loads and result folders: dropped trip files, best-driver text lines, the seven questions.

Each load writes a new run folder below its target and returns what it wrote,
read back from storage; see :mod:`ridestream.sources.sinks`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators.sequence import Running, running
from ridestream.plans import congestion, forecast, idle, ingest, profit, routes, tips
from ridestream.schema import TRIP_COLUMNS
from ridestream.sources import codec, sinks
from ridestream.sources.files import read_trip_files


def load_trip_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Decode ``file_name, line_no, line`` rows into a trip table and a reject table.

    Both tables go to a new run folder of ``target`` (``trips`` and
    ``rejects``); lines are decoded once.  Returns the trip table as written.
    """
    decoded = codec.decode(lines, "line").persist(StorageLevel.DISK_ONLY)
    run = sinks.new_run(target)
    try:
        (decoded.where(F.col("status") == codec.REJECT)
         .select("file_name", "line_no", "line", "reason", "field")
         .write.mode("errorifexists").parquet(f"{run}/rejects"))
        (decoded.where(F.col("status") == codec.OK)
         .select("file_name", "line_no", *TRIP_COLUMNS)
         .write.mode("errorifexists").parquet(f"{run}/trips"))
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{run}/trips")


def load_trip_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of dropped CSV trip files into a new run of ``target``."""
    return load_trip_lines(spark, read_trip_files(spark, source), target)


def best_driver_lines(spark: SparkSession, trips: DataFrame, folder: str) -> DataFrame:
    """Write ``(medallion,tips)`` lines of each 30-minute window's best taxi and read them back."""
    lines = tips.pair_lines(tips.top_driver_per_window(trips))
    sinks.write_lines(lines, folder)
    return sinks.read_lines(spark, folder)


def numbered_file_trips(lines: DataFrame, first_seq: F.Column) -> DataFrame:
    """Decoded file trips numbered after the typed feed, in file and line order."""
    decoded = ingest.trips_csv_scan(lines)
    counted = running(decoded, [], [Running("_n", "count", F.lit(1))],
                      order=("file_name", "line_no"), slice_by=F.col("file_name"))
    return counted.select((first_seq + F.col("_n")).cast("long").alias("seq"), *TRIP_COLUMNS)


QUESTIONS = {
    "q1_top_routes": routes.top_routes_tumbling,
    "q2_profitable_cells": profit.profitable_cells_top_ten,
    "q3_idle_alerts": idle.idle_sum_alerts,
    "q4_congested_areas": congestion.congested_areas,
    "q5_top_drivers": tips.top_driver_per_window,
    "q6_cell_tip_records": routes.cell_tip_record,
    "q7_tip_forecast": forecast.tip_forecast,
}


def seven_questions(spark: SparkSession, trips: DataFrame, file_lines: DataFrame,
                    target: str) -> DataFrame:
    """Decode and persist all trips once, then answer the seven questions into one folder each.

    The typed feed and the decoded file feed are separate sources of trips;
    file trips are numbered after the typed feed's largest ``seq``.  The
    union is written once (cutting the lineage) and every question reads
    that copy.  Returns ``question, folder, rows`` for the run.
    """
    top = trips.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    every = trips.select("seq", *TRIP_COLUMNS).unionByName(numbered_file_trips(file_lines, top))
    run = sinks.new_run(target)
    every.write.mode("errorifexists").parquet(f"{run}/trips")
    stored = spark.read.parquet(f"{run}/trips")

    def answer(name: str) -> str:
        path = f"{run}/{name}"
        QUESTIONS[name](stored).write.mode("errorifexists").parquet(path)
        return path

    # The seven writes are independent Spark jobs; submitting them together
    # lets the scheduler fill the cluster instead of running them one by one.
    with ThreadPoolExecutor(max_workers=len(QUESTIONS)) as pool:
        paths = dict(zip(QUESTIONS, pool.map(answer, QUESTIONS)))
    results = [spark.read.parquet(path).select(
        F.lit(name).alias("question"), F.lit(path).alias("folder"), F.count(F.lit(1)).alias("rows"))
        for name, path in paths.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
