"""The ordered per-key streaming questions as micro-batch steps.

Each entry names how a micro-batch of on-time trips becomes the question's
rows (``prepare``), which incremental step of
:mod:`ridestream.streaming.incremental` answers it, and the output schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.functions import grid as G
from ridestream.functions.eventtime import MINUTE, millis_between
from ridestream.functions.money import dollars, exact_cents
from ridestream.operators.sequence import Running
from ridestream.plans.idle import GAP_RANGE_MS, MEAN_LIMIT_MS
from ridestream.plans.profit import EMPTY_GAP_MS, EMPTY_WINDOW, NO_PICKUP_WINDOW, SHORT_TRIP_SECS
from ridestream.streaming.incremental import (ChainsByKey, MeanGapAlerts, NextByKey, NoFollowerByKey,
                                              RunningByKey, TopOverall, TrailingByKey)

ROUTE = G.ROUTE
CELL = ["cell_x", "cell_y"]


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType(), "timestamp": T.TimestampType()}


def _schema(fields: str) -> T.StructType:
    """A flat schema from ``name type`` pairs separated by commas."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in
                         (f.split() for f in fields.split(","))])


def timed(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("dropoff_datetime").isNotNull()).withColumn("t", F.col("dropoff_datetime"))


def in_grid(batch: DataFrame, grid: G.Grid = G.GRID_300) -> DataFrame:
    return G.in_grid(G.with_cells(timed(batch), grid), grid)


def _cell_tips(batch: DataFrame) -> DataFrame:
    return in_grid(batch).select("seq", "t", "start_cell_x", "start_cell_y", "tip_amount")


def _route_tips(batch: DataFrame) -> DataFrame:
    return in_grid(batch).select("seq", "t", *ROUTE, exact_cents(F.col("tip_amount")).alias("tip_cents"))


def _routes(batch: DataFrame) -> DataFrame:
    return in_grid(batch).select("seq", "t", *ROUTE)


def _taxi_rows(batch: DataFrame) -> DataFrame:
    return timed(batch).select("seq", "t", "medallion", "pickup_datetime", "dropoff_datetime")


def _cell_moves(batch: DataFrame) -> DataFrame:
    return in_grid(batch, G.GRID_600).select(
        "seq", "t", "medallion", F.col("ending_cell_x").alias("end_x"), F.col("ending_cell_y").alias("end_y"),
        F.col("start_cell_x").alias("start_x"), F.col("start_cell_y").alias("start_y"))


def _durations(batch: DataFrame) -> DataFrame:
    return in_grid(batch).where(F.col("trip_time_in_secs").isNotNull()).select(
        "seq", "t", "medallion", "trip_time_in_secs", "start_cell_x", "start_cell_y")


def _top_route_counts(out: str, carry: str) -> TopOverall:
    counts = TrailingByKey(f"{carry}/counts_out", f"{carry}/counts", ROUTE, 30 * MINUTE, "n_trips",
                           ["seq", *ROUTE, "n_trips"])
    return TopOverall(counts, f"{carry}/counts_out", out, f"{carry}/top",
                      [F.desc("n_trips"), F.asc("seq")], 10)


# Questions whose answer is the newest output partition rather than all of them.
LATEST_ONLY = {"route_counts_top_ten_overall"}

QUESTIONS = {
    "route_counts_top_ten_overall": (
        _routes, _top_route_counts,
        _schema("seq bigint, start_cell_x int, start_cell_y int, ending_cell_x int, ending_cell_y int, "
                "n_trips bigint, rank int")),
    "congested_areas": (
        _durations,
        lambda out, carry: ChainsByKey(out, carry, "medallion", "trip_time_in_secs",
                                       ["start_cell_x", "start_cell_y"]),
        _schema("first_seq bigint, last_seq bigint, start_cell_x int, start_cell_y int")),
    "cell_tip_record": (
        _cell_tips,
        lambda out, carry: RunningByKey(out, carry, ["start_cell_x", "start_cell_y"],
                                        [Running("max_tip", "max", F.col("tip_amount"))],
                                        ["seq", "start_cell_x", "start_cell_y", "max_tip"]),
        _schema("seq bigint, start_cell_x int, start_cell_y int, max_tip double")),
    "route_tips_running": (
        _route_tips,
        lambda out, carry: RunningByKey(out, carry, ROUTE, [Running("_cents", "sum", F.col("tip_cents"))],
                                        ["seq", *ROUTE, dollars(F.col("_cents")).alias("total_tips")]),
        _schema("seq bigint, start_cell_x int, start_cell_y int, ending_cell_x int, ending_cell_y int, "
                "total_tips double")),
    "route_counts_trailing": (
        _routes,
        lambda out, carry: TrailingByKey(out, carry, ROUTE, 30 * MINUTE, "n_trips", ["seq", *ROUTE, "n_trips"]),
        _schema("seq bigint, start_cell_x int, start_cell_y int, ending_cell_x int, ending_cell_y int, "
                "n_trips bigint")),
    "idle_gaps_next_trip": (
        _taxi_rows,
        lambda out, carry: NextByKey(out, carry, "medallion", ["pickup_datetime"], lambda p: p.select(
            "seq", "next_seq", "medallion",
            millis_between(F.col("next_pickup_datetime"), F.col("dropoff_datetime")).alias("gap_ms"))),
        _schema("seq bigint, next_seq bigint, medallion string, gap_ms bigint")),
    "taxis_without_pickup": (
        _cell_moves,
        lambda out, carry: NoFollowerByKey(out, carry, ["medallion"], [("end_x", "start_x"), ("end_y", "start_y")],
                                           NO_PICKUP_WINDOW, ["seq", "medallion", F.col("end_x").alias("cell_x"),
                                                              F.col("end_y").alias("cell_y")]),
        _schema("seq bigint, medallion string, cell_x int, cell_y int")),
    "idle_mean_alerts": (
        _taxi_rows,
        lambda out, carry: MeanGapAlerts(out, carry, *GAP_RANGE_MS, MEAN_LIMIT_MS),
        _schema("seq bigint, mean_idle_time double")),
}


def _profit_rows(batch: DataFrame) -> DataFrame:
    rows = in_grid(batch, G.GRID_600).where(
        (F.col("trip_time_in_secs") <= SHORT_TRIP_SECS) & F.col("fare_amount").isNotNull()
        & F.col("tip_amount").isNotNull())
    return rows.select("seq", "t", F.col("start_cell_x").alias("cell_x"), F.col("start_cell_y").alias("cell_y"),
                       (exact_cents(F.col("fare_amount")) + exact_cents(F.col("tip_amount"))).alias("c"))


def _empty_rows(batch: DataFrame) -> DataFrame:
    return in_grid(batch, G.GRID_600).select("seq", "t", "medallion", "pickup_datetime", "dropoff_datetime",
                                             "ending_cell_x", "ending_cell_y")


def _empty_events(paired: DataFrame) -> DataFrame:
    gap = millis_between(F.col("next_pickup_datetime"), F.col("dropoff_datetime"))
    return paired.where(gap > EMPTY_GAP_MS).select(
        F.col("next_seq").alias("empty_seq"), F.col("seq").alias("prev_seq"), "medallion",
        F.col("ending_cell_x").alias("cell_x"), F.col("ending_cell_y").alias("cell_y"),
        gap.alias("gap_ms"), F.col("next_t").alias("t"))


PROFIT_STAGES = {
    "profit": (
        _profit_rows,
        lambda out, carry: RunningByKey(out, carry, CELL, [Running("_sum", "sum", F.col("c")),
                                                           Running("_n", "count", F.col("c"))],
                                        ["seq", *CELL, (F.col("_sum").cast("double") / F.col("_n") / 100.0).alias("profit"), "t"])),
    "empty": (
        _empty_rows,
        lambda out, carry: NextByKey(out, carry, "medallion", ["t", "pickup_datetime"], _empty_events)),
}

PROFIT_SCHEMA = _schema("seq bigint, cell_x int, cell_y int, profit double, t timestamp, batch_id bigint")
EVENTS_SCHEMA = _schema("empty_seq bigint, prev_seq bigint, medallion string, cell_x int, cell_y int, "
                        "gap_ms bigint, t timestamp, batch_id bigint")
COUNTS_SCHEMA = _schema("empty_seq bigint, cell_x int, cell_y int, empty_taxis bigint, t timestamp, "
                        "batch_id bigint")


def event_rows(batch: DataFrame) -> DataFrame:
    """Empty-taxi events as rows of the trailing count (they arrive in event-time order)."""
    return batch.select("empty_seq", "t", *CELL)


def empty_counts(out: str, carry: str) -> TrailingByKey:
    return TrailingByKey(out, carry, CELL, EMPTY_WINDOW, "empty_taxis",
                         ["empty_seq", *CELL, "empty_taxis", "t"], seq="empty_seq")
