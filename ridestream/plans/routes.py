"""Routes: where trips go, how often, and what they tip.

A route is the four cells (start x, start y, ending x, ending y) of a trip on
the 300 x 300 grid.  Grouping always uses the four ints; the textual labels
exist for output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions import grid as G
from ridestream.functions.eventtime import MINUTE
from ridestream.functions.money import dollars, exact_cents
from ridestream.operators import ranking, sequence, windows
from ridestream.operators.heavy_hitters import frequent_items
from ridestream.plans.sqlparts import (CELLS_300, CELLS_600, IN_300, TRIPS_300_IN_GRID,
                                       window_end_sql, window_start_sql)
from ridestream.sources.tables import timed

ROUTE = G.ROUTE
ROUTE_WINDOW = 30 * MINUTE
BATCH_WINDOW = 5 * MINUTE


def _cells(trips: DataFrame, grid: G.Grid) -> DataFrame:
    return G.with_cells(trips, grid).select("seq", *ROUTE)


def grid_cells_300(trips: DataFrame) -> DataFrame:
    """Every trip's pickup and drop-off cells on the 300 x 300 grid."""
    return _cells(trips, G.GRID_300)


def grid_cells_600(trips: DataFrame) -> DataFrame:
    """Every trip's pickup and drop-off cells on the 600 x 600 grid."""
    return _cells(trips, G.GRID_600)


def trips_in_grid(trips: DataFrame) -> DataFrame:
    """Trips whose pickup and drop-off both fall inside the 300 x 300 grid."""
    return G.in_grid(_cells(trips, G.GRID_300))


def in_grid_timed(trips: DataFrame) -> DataFrame:
    """In-grid trips with event time ``t``; the input of most route questions."""
    return G.in_grid(G.with_cells(timed(trips), G.GRID_300))


_COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def with_lenient_values(rows: DataFrame) -> DataFrame:
    """Rows with all four coordinates, their route and the half bounds test result."""
    full = rows.where(F.greatest(*[F.col(c).isNull() for c in _COORDS]) == F.lit(False))
    cells = G.with_cells(full, G.GRID_300)
    passes = F.coalesce(G.half_bounds(300), F.lit(False))
    return cells.select(
        "*", passes.alias("passes"),
        F.when(passes, 1).otherwise(0).cast("int").alias("lenient_count"),
        F.when(passes, F.col("tip_amount")).otherwise(F.lit(0.0)).alias("lenient_tip"))


def route_values_lenient(trips: DataFrame) -> DataFrame:
    """Each trip's route with a count and tip that are zeroed when the half bounds test fails.

    Only trips with all four coordinates are considered.
    """
    return with_lenient_values(trips).select("seq", *ROUTE, "passes", "lenient_count", "lenient_tip")


def route_keys(trips: DataFrame) -> DataFrame:
    """The two textual labels of every in-grid trip's route."""
    return trips_in_grid(trips).select(
        "seq", G.route_key_underscore().alias("key_underscore"),
        G.route_key_concat().alias("key_concat"))


def route_counts_trailing(trips: DataFrame) -> DataFrame:
    """For each in-grid trip, its route's trips over the trailing 30 minutes.

    The count covers ``(t - 30 min, t]`` and only rows ordered at or before
    the trip, itself included.
    """
    rows = in_grid_timed(trips).select("seq", "t", *ROUTE)
    counted = sequence.trailing_count(rows, ROUTE, ROUTE_WINDOW, out="n_trips")
    return counted.select("seq", *ROUTE, "n_trips")


def route_counts_top_ten_overall(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ten largest trailing route counts ever emitted; ties to the smaller seq."""
    counts = route_counts_trailing(trips)
    top = ranking.top_n_overall(counts, [F.desc("n_trips"), F.asc("seq")], n)
    return top.select("rank", "seq", *ROUTE, "n_trips")


def route_counts_tumbling(trips: DataFrame) -> DataFrame:
    """In-grid trips per route and 30-minute tumbling window."""
    rows = in_grid_timed(trips).select("t", *ROUTE)
    return windows.tumbling(rows, "t", ROUTE_WINDOW, ROUTE, [F.count(F.lit(1)).alias("n_trips")])


def top_routes_tumbling(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ten most frequent in-grid routes of every 30-minute tumbling window.

    Ties go to the smaller route, compared cell by cell.
    """
    counts = route_counts_tumbling(trips)
    order = [F.desc("n_trips")] + [F.asc(c) for c in ROUTE]
    top = ranking.top_n_per_group(counts, ["window_start"], order, n)
    return top.select("window_start", "window_end", "rank", *ROUTE, "n_trips")


def top_routes_hopping(trips: DataFrame, n: int = 10) -> DataFrame:
    """Every 5 minutes, the ten most frequent routes of the last 30 minutes.

    Trips failing the lenient half-bounds test keep their route but count 0,
    so a route may rank with 0 trips.
    """
    values = with_lenient_values(timed(trips)).select("t", *ROUTE, "lenient_count")
    sums = windows.hopping(values, "t", ROUTE_WINDOW, BATCH_WINDOW, ROUTE,
                           [F.sum("lenient_count").alias("_c")],
                           [F.sum("_c").cast("long").alias("n_trips")])
    order = [F.desc("n_trips")] + [F.asc(c) for c in ROUTE]
    top = ranking.top_n_per_group(sums, ["window_start"], order, n)
    return top.select("window_start", "window_end", "rank", *ROUTE, "n_trips")


def route_max_tip_per_batch(trips: DataFrame) -> DataFrame:
    """The largest lenient tip per route and 5-minute tumbling window."""
    valued = with_lenient_values(timed(trips)).select("t", *ROUTE, F.col("lenient_tip").alias("v"))
    return windows.tumbling(valued, "t", BATCH_WINDOW, ROUTE, [F.max("v").alias("max_tip")])


def cell_tip_record(trips: DataFrame) -> DataFrame:
    """For each in-grid trip, the largest tip so far from its pickup cell."""
    rows = in_grid_timed(trips).select("seq", "t", "start_cell_x", "start_cell_y", "tip_amount")
    out = sequence.running(rows, ["start_cell_x", "start_cell_y"],
                           [sequence.Running("max_tip", "max", F.col("tip_amount"))])
    return out.select("seq", "start_cell_x", "start_cell_y", "max_tip")


def route_tips_running(trips: DataFrame) -> DataFrame:
    """For each in-grid trip, the running tip sum of its route, exact in cents."""
    rows = in_grid_timed(trips).select("seq", "t", *ROUTE, exact_cents(F.col("tip_amount")).alias("tip_cents"))
    out = sequence.running(rows, ROUTE, [sequence.Running("_cents", "sum", F.col("tip_cents"))])
    return out.select("seq", *ROUTE, dollars(F.col("_cents")).alias("total_tips"))


def route_heavy_hitters_approx(trips: DataFrame, support: float = 0.001,
                               error: float = 0.0001) -> DataFrame:
    """Routes carrying at least ``support`` of all in-grid trips, in bounded memory.

    Counts come from mergeable frequent-item summaries: every route at or
    above ``support`` is reported, none below ``support - error``, and an
    estimate undercounts by at most ``error`` times the number of trips.
    Rows without a drop-off time count too.
    """
    rows = G.in_grid(G.with_cells(trips, G.GRID_300)).select(*ROUTE)
    found = frequent_items(rows, ROUTE, support=support, error=error)
    return found.select(*ROUTE, F.col("estimate").alias("est_trips"))


_ROUTE_COLS = "start_cell_x, start_cell_y, ending_cell_x, ending_cell_y"

GRID_CELLS_300_SQL = f"SELECT seq, {CELLS_300} FROM taxi_trips"

GRID_CELLS_600_SQL = f"SELECT seq, {CELLS_600} FROM taxi_trips"

TRIPS_IN_GRID_SQL = f"""
SELECT seq, {_ROUTE_COLS} FROM (SELECT seq, {CELLS_300} FROM taxi_trips) WHERE {IN_300}"""

ROUTE_VALUES_LENIENT_SQL = f"""
WITH c AS (
  SELECT seq, tip_amount, {CELLS_300} FROM taxi_trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL),
p AS (SELECT *, coalesce(start_cell_x >= 1 AND start_cell_y >= 1
                 AND ending_cell_x <= 300 AND ending_cell_y <= 300, false) AS passes FROM c)
SELECT seq, {_ROUTE_COLS}, passes,
       CAST(CASE WHEN passes THEN 1 ELSE 0 END AS INTEGER) AS lenient_count,
       CASE WHEN passes THEN tip_amount ELSE 0.0e0 END AS lenient_tip
FROM p"""

ROUTE_KEYS_SQL = f"""
SELECT seq,
  concat_ws('_', start_cell_x, start_cell_y, ending_cell_x, ending_cell_y) AS key_underscore,
  concat(start_cell_y, '.0', start_cell_x, '.0', ending_cell_y, '.0', ending_cell_x, '.0') AS key_concat
FROM ({TRIPS_IN_GRID_SQL})"""

ROUTE_COUNTS_TRAILING_SQL = f"""
WITH g AS ({TRIPS_300_IN_GRID})
SELECT a.seq, a.start_cell_x, a.start_cell_y, a.ending_cell_x, a.ending_cell_y,
       count(*)::BIGINT AS n_trips
FROM g a JOIN g b
  ON a.start_cell_x = b.start_cell_x AND a.start_cell_y = b.start_cell_y
 AND a.ending_cell_x = b.ending_cell_x AND a.ending_cell_y = b.ending_cell_y
 AND b.t > a.t - INTERVAL 30 MINUTE AND (b.t < a.t OR (b.t = a.t AND b.seq <= a.seq))
GROUP BY ALL"""

ROUTE_COUNTS_TOP_TEN_OVERALL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, seq) AS INTEGER) AS rank,
       seq, {_ROUTE_COLS}, n_trips
FROM ({ROUTE_COUNTS_TRAILING_SQL}) ORDER BY n_trips DESC, seq LIMIT 10"""

ROUTE_COUNTS_TUMBLING_SQL = f"""
SELECT {window_start_sql('t', ROUTE_WINDOW)} AS window_start,
       {window_end_sql('t', ROUTE_WINDOW)} AS window_end,
       {_ROUTE_COLS}, count(*)::BIGINT AS n_trips
FROM ({TRIPS_300_IN_GRID}) GROUP BY ALL"""

TOP_ROUTES_TUMBLING_SQL = f"""
SELECT window_start, window_end, rank, {_ROUTE_COLS}, n_trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY n_trips DESC, {_ROUTE_COLS}) AS INTEGER) AS rank
  FROM ({ROUTE_COUNTS_TUMBLING_SQL})) WHERE rank <= 10"""

TOP_ROUTES_HOPPING_SQL = f"""
WITH v AS (
  SELECT r.*, t.dropoff_datetime AS t FROM ({ROUTE_VALUES_LENIENT_SQL}) r
  JOIN taxi_trips t USING (seq) WHERE t.dropoff_datetime IS NOT NULL),
w AS (
  SELECT v.*, unnest(range(floor(epoch_us(t) / {BATCH_WINDOW})::BIGINT - 5,
                           floor(epoch_us(t) / {BATCH_WINDOW})::BIGINT + 1)) AS w FROM v),
s AS (
  SELECT w, {_ROUTE_COLS}, sum(lenient_count)::BIGINT AS n_trips FROM w GROUP BY ALL)
SELECT make_timestamp(w * {BATCH_WINDOW}) AS window_start,
       make_timestamp(w * {BATCH_WINDOW} + {ROUTE_WINDOW}) AS window_end,
       rank, {_ROUTE_COLS}, n_trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY w ORDER BY n_trips DESC, {_ROUTE_COLS})
         AS INTEGER) AS rank FROM s) WHERE rank <= 10"""

ROUTE_MAX_TIP_PER_BATCH_SQL = f"""
SELECT {window_start_sql('t', BATCH_WINDOW)} AS window_start,
       {window_end_sql('t', BATCH_WINDOW)} AS window_end,
       {_ROUTE_COLS}, max(lenient_tip) AS max_tip
FROM (SELECT r.*, t.dropoff_datetime AS t FROM ({ROUTE_VALUES_LENIENT_SQL}) r
      JOIN taxi_trips t USING (seq) WHERE t.dropoff_datetime IS NOT NULL)
GROUP BY ALL"""

CELL_TIP_RECORD_SQL = f"""
SELECT seq, start_cell_x, start_cell_y,
  max(tip_amount) OVER (PARTITION BY start_cell_x, start_cell_y ORDER BY t, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_tip
FROM ({TRIPS_300_IN_GRID})"""

ROUTE_TIPS_RUNNING_SQL = f"""
SELECT seq, {_ROUTE_COLS},
  coalesce(sum(round(tip_amount * 100)::BIGINT) OVER (
    PARTITION BY {_ROUTE_COLS} ORDER BY t, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) / 100e0 AS total_tips
FROM ({TRIPS_300_IN_GRID})"""

