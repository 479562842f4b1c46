"""Tips per taxi: totals per window, the best-tipped taxi, and the record day.

"Driver" means the vehicle, keyed by its medallion.  Tips are summed exactly
in cents; a taxi whose tips in a window are all null has 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import DAY, MINUTE
from ridestream.functions.money import dollars, exact_cents
from ridestream.operators import ranking, windows
from ridestream.plans.sqlparts import window_end_sql, window_start_sql
from ridestream.sources.tables import timed

TIP_WINDOW = 30 * MINUTE
WINDOW_COLUMNS = ["window_start", "window_end", "medallion", "tips"]


def tips_per_taxi(trips: DataFrame, width_micros: int) -> DataFrame:
    """Tip total per medallion and tumbling window of ``width_micros``."""
    rows = timed(trips).select("t", "medallion", exact_cents(F.col("tip_amount")).alias("c"))
    sums = windows.tumbling(rows, "t", width_micros, ["medallion"],
                            [F.coalesce(F.sum("c"), F.lit(0)).alias("_cents")])
    return sums.select("window_start", "window_end", "medallion",
                       dollars(F.col("_cents")).alias("tips"))


def tips_per_taxi_window(trips: DataFrame) -> DataFrame:
    """Tip total per taxi and 30-minute tumbling window."""
    return tips_per_taxi(trips, TIP_WINDOW)


def daily_tips(trips: DataFrame) -> DataFrame:
    """Tip total per taxi and UTC day."""
    return tips_per_taxi(trips, DAY)


def best_per_window(trips: DataFrame, width_micros: int) -> DataFrame:
    """The best-tipped taxi of each window; ties go to the smaller medallion."""
    sums = tips_per_taxi(trips, width_micros)
    best = ranking.argmax_per_group(sums, ["window_start", "window_end"], "tips", "medallion")
    return best.select(*WINDOW_COLUMNS)


def top_driver_per_window(trips: DataFrame, width_micros: int = TIP_WINDOW) -> DataFrame:
    """The best-tipped taxi of each 30-minute tumbling window."""
    return best_per_window(trips, width_micros)


def top_driver_per_day(trips: DataFrame) -> DataFrame:
    """The best-tipped taxi of each UTC day."""
    return best_per_window(trips, DAY)


def best_driver_day_overall(trips: DataFrame) -> DataFrame:
    """The single best taxi-day by tips; ties to the smaller medallion, then the earlier day."""
    days = daily_tips(trips)
    top = ranking.top_n_overall(days, [F.desc("tips"), F.asc("medallion"), F.asc("window_start")], 1)
    return top.select(*WINDOW_COLUMNS)


def pair_lines(best: DataFrame) -> DataFrame:
    """Format ``(medallion,tips)`` text lines, tips as the shortest round-trip decimal.

    Spark prints a double as its shortest representation; numbers it prints
    in scientific notation are rewritten as plain decimals.
    """
    text = F.col("tips").cast("string")
    plain = F.when(text.contains("E"),
                   F.regexp_replace(F.col("tips").cast("decimal(38,10)").cast("string"),
                                    r"(\.\d*?)0+$", "$1")).otherwise(text)
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return best.select(F.concat(F.lit("("), F.col("medallion"), F.lit(","), plain, F.lit(")")).alias("line"))


def _tips_sql(width: int) -> str:
    return f"""
SELECT {window_start_sql('dropoff_datetime', width)} AS window_start,
       {window_end_sql('dropoff_datetime', width)} AS window_end,
       medallion, coalesce(sum(round(tip_amount * 100)::BIGINT), 0) / 100e0 AS tips
FROM taxi_trips WHERE dropoff_datetime IS NOT NULL GROUP BY ALL"""


def _best_sql(width: int) -> str:
    return f"""
SELECT window_start, window_end, medallion, tips FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY tips DESC, medallion) AS r
  FROM ({_tips_sql(width)})) WHERE r = 1"""


TIPS_PER_TAXI_WINDOW_SQL = _tips_sql(TIP_WINDOW)

DAILY_TIPS_SQL = _tips_sql(DAY)

TOP_DRIVER_PER_WINDOW_SQL = _best_sql(TIP_WINDOW)

TOP_DRIVER_PER_DAY_SQL = _best_sql(DAY)

BEST_DRIVER_DAY_OVERALL_SQL = f"""
SELECT window_start, window_end, medallion, tips FROM ({DAILY_TIPS_SQL})
ORDER BY tips DESC, medallion, window_start LIMIT 1"""
