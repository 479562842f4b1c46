"""Profitable areas: running profit per cell against the empty taxis waiting there.

Everything here uses the 600 x 600 grid and keeps only trips whose four cells
lie inside it.  A taxi is *empty* at its drop-off cell when its next pickup
comes more than 15 minutes later; the event is known, and timed, when that
next trip arrives.  A cell's *profit* is the running mean of fare plus tip
over its short trips (at most 15 minutes).  Pairing the two streams of one
cell within 15 minutes gives the profit per empty taxi.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions import grid as G
from ridestream.functions.eventtime import MINUTE, micros, window_bounds
from ridestream.functions.money import exact_cents
from ridestream.operators import ranking, sequence
from ridestream.operators.bandjoin import followed_within, interval_join
from ridestream.plans.idle import next_trip_gaps
from ridestream.plans.sqlparts import TRIPS_600_IN_GRID, window_end_sql, window_start_sql
from ridestream.sources.tables import timed

EMPTY_GAP_MS = 15 * 60 * 1000
SHORT_TRIP_SECS = 900
EMPTY_WINDOW = 30 * MINUTE
PAIR_WINDOW = 15 * MINUTE
NO_PICKUP_WINDOW = 15 * MINUTE
RANK_WINDOW = 30 * MINUTE
CELL = ["cell_x", "cell_y"]


def trips_600(trips: DataFrame) -> DataFrame:
    """Timed trips with 600-grid cells, kept inside the grid."""
    return G.in_grid(G.with_cells(timed(trips), G.GRID_600), G.GRID_600)


def profit_rows(trips: DataFrame) -> DataFrame:
    """Running mean of fare plus tip per pickup cell, with the trip's time ``t``."""
    rows = (trips_600(trips)
            .where((F.col("trip_time_in_secs") <= SHORT_TRIP_SECS)
                   & F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull())
            .select("seq", "t", F.col("start_cell_x").alias("cell_x"),
                    F.col("start_cell_y").alias("cell_y"),
                    (exact_cents(F.col("fare_amount")) + exact_cents(F.col("tip_amount"))).alias("c")))
    out = sequence.running(rows, CELL, [sequence.Running("_sum", "sum", F.col("c")),
                                        sequence.Running("_n", "count", F.col("c"))])
    return out.select("seq", *CELL, (F.col("_sum").cast("double") / F.col("_n") / 100.0).alias("profit"), "t")


def empty_rows(trips: DataFrame) -> DataFrame:
    """Empty-taxi events with the event time ``t`` of the next trip."""
    rows = trips_600(trips).select("seq", "medallion", "t", "pickup_datetime", "dropoff_datetime",
                                   "ending_cell_x", "ending_cell_y")
    gaps = next_trip_gaps(rows).where(F.col("gap_ms") > EMPTY_GAP_MS)
    return gaps.select(F.col("next_seq").alias("empty_seq"), F.col("seq").alias("prev_seq"),
                       "medallion", F.col("ending_cell_x").alias("cell_x"),
                       F.col("ending_cell_y").alias("cell_y"), "gap_ms", F.col("next_t").alias("t"))


def empty_count_rows(trips: DataFrame) -> DataFrame:
    """Trailing 30-minute counts of empty-taxi events per cell, with the event time ``t``."""
    events = empty_rows(trips).select("empty_seq", *CELL, "t")
    counted = sequence.trailing_count(events, CELL, EMPTY_WINDOW, out="empty_taxis", seq="empty_seq")
    return counted.select("empty_seq", *CELL, "empty_taxis", "t")


def profitability_rows(trips: DataFrame) -> DataFrame:
    """Every profit row and empty-taxi row of one cell less than 15 minutes apart.

    A band join on ``(cell, 15-minute bucket)`` (see
    :mod:`ridestream.operators.bandjoin`).  The output grows with the square of a cell's traffic,
    as the question asks; the slices keep the work proportional to it and
    spread a busy cell over many tasks.  Returns the pair's later time ``t``.
    """
    profit = profit_rows(trips).select("seq", *CELL, "profit", F.col("t").alias("t_p"))
    empty = empty_count_rows(trips).select("empty_seq", *CELL, "empty_taxis", F.col("t").alias("t_e"))
    pairs = interval_join(profit, empty, CELL, PAIR_WINDOW, "t_p", "t_e")
    return pairs.select(*CELL, F.col("seq").alias("profit_seq"), "empty_seq",
                        (F.col("profit") / F.col("empty_taxis")).alias("profitability"),
                        F.greatest("t_p", "t_e").alias("t"))


def best_profitability(trips: DataFrame) -> DataFrame:
    """For each profit row and empty-taxi row, the best profitability among its pairs with rows before it.

    Every pair of :func:`profitability_rows` counts at its later row.  A row's best partner has
    the largest profit, or the fewest empty taxis (the most for a loss), of the last 15 minutes, so no pair is built:
    per cell and 15-minute slice, running extremes from the start of the slice cover the partners in it, and
    running extremes from its end backwards those that rows of the next slice can still reach.
    """
    at, width = micros(F.col("t")), F.lit(PAIR_WINDOW)
    nothing = F.lit(None)
    profit = profit_rows(trips).select(*CELL, "t", "profit", nothing.cast("long").alias("empty_taxis"))
    empty = empty_count_rows(trips).select(*CELL, "t", nothing.cast("double").alias("profit"), "empty_taxis")
    rows = profit.unionByName(empty)
    own = rows.select(*CELL, "t", at.alias("_at"), F.lit(1).alias("_here"), "profit", "empty_taxis",
                      F.col("profit").alias("_profit"), F.col("empty_taxis").alias("_empty"))
    # The same rows looking back from 15 minutes earlier; they are no partners there.
    back = rows.select(*CELL, "t", (at - width).alias("_at"), F.lit(0).alias("_here"), "profit", "empty_taxis",
                       nothing.cast("double").alias("_profit"), nothing.cast("long").alias("_empty"))
    per_slice = Window.partitionBy(*CELL, F.floor(F.col("_at") / width))
    up_to = per_slice.orderBy("_at")
    beyond = per_slice.orderBy(F.desc("_at"), "_here").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def partner(extreme: Callable[[str], Column], column: str) -> Column:
        return F.when(F.col("_here") == 1, extreme(column).over(up_to)).otherwise(extreme(column).over(beyond))

    met = own.unionByName(back).select(
        *CELL, "t", "profit", "empty_taxis", partner(F.max, "_profit").alias("most"),
        partner(F.min, "_empty").alias("fewest"), partner(F.max, "_empty").alias("fullest"))
    value = F.when(F.col("profit").isNull(), F.col("most") / F.col("empty_taxis")).otherwise(
        F.col("profit") / F.when(F.col("profit") >= 0, F.col("fewest")).otherwise(F.col("fullest")))
    return met.select(*CELL, "t", value.alias("profitability")).where("profitability is not null")


def profitable_cells_top_ten(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ten most profitable cells per 30-minute window (largest profitability there)."""
    start, end = window_bounds(F.col("t"), RANK_WINDOW)
    best = (best_profitability(trips).groupBy(start.alias("window_start"), end.alias("window_end"), *CELL)
            .agg(F.max("profitability").alias("profitability")))
    order = [F.desc("profitability"), F.asc("cell_x"), F.asc("cell_y")]
    top = ranking.top_n_per_group(best, ["window_start"], order, n)
    return top.select("window_start", "window_end", "rank", *CELL, "profitability")


def area_profit_running(trips: DataFrame) -> DataFrame:
    """Running mean of fare plus tip per 600-grid pickup cell over trips of at most 15 minutes.

    Sums are exact in cents; the mean runs over all time, one value per trip.
    """
    return profit_rows(trips).drop("t")


def empty_taxi_events(trips: DataFrame) -> DataFrame:
    """Moments a taxi stayed empty more than 15 minutes after a drop-off, at its drop-off cell."""
    return empty_rows(trips).drop("t")


def empty_taxis_per_cell(trips: DataFrame) -> DataFrame:
    """For each empty-taxi event, its cell's events over the trailing 30 minutes."""
    return empty_count_rows(trips).drop("t")


def area_profitability(trips: DataFrame) -> DataFrame:
    """Profit per empty taxi for every profit and empty-taxi row of one cell within 15 minutes."""
    return profitability_rows(trips).drop("t")


def taxis_without_pickup(trips: DataFrame) -> DataFrame:
    """Trips after which the taxi starts no trip from the drop-off cell within 15 minutes.

    An anti join on ``(medallion, cell, 15-minute bucket)``; order and
    distance are a residual test.  Trips near the end of the input qualify too.
    """
    rows = trips_600(trips)
    a = rows.select("seq", "medallion", "t", F.col("ending_cell_x").alias("cell_x"),
                    F.col("ending_cell_y").alias("cell_y"))
    b = rows.select("medallion", F.col("start_cell_x").alias("cell_x"), F.col("start_cell_y").alias("cell_y"),
                    F.col("t").alias("b_t"), F.col("seq").alias("b_seq"))
    return followed_within(a, b, ["medallion", *CELL], NO_PICKUP_WINDOW).select("seq", "medallion", *CELL)


_P = f"""
SELECT seq, start_cell_x AS cell_x, start_cell_y AS cell_y, t,
  sum(round(fare_amount * 100)::BIGINT + round(tip_amount * 100)::BIGINT) OVER w
    / count(*) OVER w / 100e0 AS profit
FROM ({TRIPS_600_IN_GRID})
WHERE trip_time_in_secs <= {SHORT_TRIP_SECS} AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
WINDOW w AS (PARTITION BY start_cell_x, start_cell_y ORDER BY t, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_E = f"""
SELECT * FROM (
  SELECT lead(seq) OVER w AS empty_seq, seq AS prev_seq, medallion,
         ending_cell_x AS cell_x, ending_cell_y AS cell_y, lead(t) OVER w AS t,
         epoch_ms(lead(pickup_datetime) OVER w) - epoch_ms(dropoff_datetime) AS gap_ms
  FROM ({TRIPS_600_IN_GRID}) WINDOW w AS (PARTITION BY medallion ORDER BY t, seq))
WHERE empty_seq IS NOT NULL AND gap_ms > {EMPTY_GAP_MS}"""

_EC = f"""
SELECT a.empty_seq, a.cell_x, a.cell_y, a.t, count(*)::BIGINT AS empty_taxis
FROM ({_E}) a JOIN ({_E}) b ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y
 AND b.t > a.t - INTERVAL 30 MINUTE
 AND (b.t < a.t OR (b.t = a.t AND b.empty_seq <= a.empty_seq))
GROUP BY ALL"""

_AP = f"""
SELECT p.cell_x, p.cell_y, p.seq AS profit_seq, e.empty_seq,
       p.profit / e.empty_taxis AS profitability, greatest(p.t, e.t) AS t
FROM ({_P}) p JOIN ({_EC}) e ON p.cell_x = e.cell_x AND p.cell_y = e.cell_y
 AND abs(epoch_us(p.t) - epoch_us(e.t)) < {PAIR_WINDOW}"""

AREA_PROFIT_RUNNING_SQL = f"SELECT seq, cell_x, cell_y, profit FROM ({_P})"

EMPTY_TAXI_EVENTS_SQL = f"SELECT empty_seq, prev_seq, medallion, cell_x, cell_y, gap_ms FROM ({_E})"

EMPTY_TAXIS_PER_CELL_SQL = f"SELECT empty_seq, cell_x, cell_y, empty_taxis FROM ({_EC})"

AREA_PROFITABILITY_SQL = f"SELECT cell_x, cell_y, profit_seq, empty_seq, profitability FROM ({_AP})"

PROFITABLE_CELLS_TOP_TEN_SQL = f"""
SELECT window_start, window_end, rank, cell_x, cell_y, profitability FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY profitability DESC, cell_x, cell_y) AS INTEGER) AS rank
  FROM (SELECT {window_start_sql('t', RANK_WINDOW)} AS window_start,
               {window_end_sql('t', RANK_WINDOW)} AS window_end,
               cell_x, cell_y, max(profitability) AS profitability
        FROM ({_AP}) GROUP BY ALL))
WHERE rank <= 10"""

TAXIS_WITHOUT_PICKUP_SQL = f"""
SELECT a.seq, a.medallion, a.ending_cell_x AS cell_x, a.ending_cell_y AS cell_y
FROM ({TRIPS_600_IN_GRID}) a
WHERE NOT EXISTS (
  SELECT 1 FROM ({TRIPS_600_IN_GRID}) b
  WHERE b.medallion = a.medallion AND b.start_cell_x = a.ending_cell_x
    AND b.start_cell_y = a.ending_cell_y
    AND (b.t > a.t OR (b.t = a.t AND b.seq > a.seq))
    AND b.t <= a.t + INTERVAL 15 MINUTE)"""
