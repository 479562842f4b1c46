"""The fleet at work: how well its taxis are used, and where idle ones should go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, MICROS_PER_SECOND, MINUTE, micros, slice_start
from ridestream.functions.grid import GRID_600
from ridestream.operators.sequence import Running, running
from ridestream.plans.profit import PROFITABLE_CELLS_TOP_TEN_SQL, RANK_WINDOW, profitable_cells_top_ten
from ridestream.plans.sqlparts import CELLS_600

LONGEST_IDLE = 60 * MINUTE
SHORTEST_WAIT = 10 * MINUTE


def shifts(trips: DataFrame) -> DataFrame:
    """Stretches of time of each taxi, with (``busy``) and without a passenger, that nowhere overlap.

    Trips run in order of pickup.  Each adds what it covers beyond all earlier drop-offs; if the latest of
    these lies before its pickup, the taxi was idle in between, or off duty after more than an hour.
    """
    rows = trips.where(F.col("pickup_datetime") < F.col("dropoff_datetime")).select(
        "seq", "medallion", F.col("pickup_datetime").alias("t"), micros(F.col("pickup_datetime")).alias("since"),
        micros(F.col("dropoff_datetime")).alias("until"))
    reached = running(rows, ["medallion"], [Running("reach", "max", F.col("until"))], exclusive=True)
    busy = F.struct(F.lit(True).alias("busy"), F.greatest("since", "reach").alias("since"), F.col("until"))
    idle = F.struct(F.lit(False).alias("busy"), F.col("reach").alias("since"), F.col("since").alias("until"))
    near = F.col("since") - F.col("reach") <= LONGEST_IDLE
    return (reached.select("medallion", F.inline(F.array(busy, F.when(near, idle))))
            .where(F.col("since") < F.col("until")))


def fleet_utilisation(trips: DataFrame) -> DataFrame:
    """Per UTC hour, the seconds its taxis drive passengers and the seconds they stand idle between trips."""
    hour = F.explode(F.sequence(F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR))).alias("hour")
    start = F.col("hour") * F.lit(HOUR)
    inside = F.least(F.col("until"), start + F.lit(HOUR)) - F.greatest(F.col("since"), start)
    per_taxi = shifts(trips).select("*", hour).groupBy("hour", "medallion").agg(
        F.sum(F.when(F.col("busy"), inside).otherwise(0)).alias("busy"),
        F.sum(F.when(F.col("busy"), 0).otherwise(inside)).alias("idle"))
    return per_taxi.groupBy("hour").agg(
        F.count("*").alias("taxis"), F.sum("busy").alias("busy"), F.sum("idle").alias("idle")).select(
        slice_start(F.col("hour"), HOUR).alias("hour_start"), "taxis",
        (F.col("busy") / MICROS_PER_SECOND).alias("occupied_secs"), (F.col("idle") / MICROS_PER_SECOND).alias("idle_secs"),
        (F.col("busy") / (F.col("busy") + F.col("idle"))).alias("utilisation"))


def idle_at_window_ends(trips: DataFrame) -> DataFrame:
    """Every taxi that stands idle at the end of a half hour, with the place of its last drop-off.

    Its last drop-off lies 10 to 60 minutes back and it has picked up nobody since.  Walking each taxi's trips
    backwards, the earliest drop-off and the earliest pickup of all later trips tell both.
    """
    rows = trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()).select(
        "medallion", micros(F.col("dropoff_datetime")).alias("dropped"), micros(F.col("pickup_datetime")).alias("picked"),
        F.timestamp_micros(-micros(F.col("dropoff_datetime"))).alias("t"), (-F.col("seq")).alias("seq"),
        GRID_600.cell_x(F.col("dropoff_longitude")).alias("cell_x"), GRID_600.cell_y(F.col("dropoff_latitude")).alias("cell_y"))
    later = running(rows, ["medallion"], [Running("next_dropped", "max", -F.col("dropped")),
                                          Running("next_picked", "max", -F.col("picked"))], exclusive=True)
    ends = F.sequence(F.ceil((F.col("dropped") + SHORTEST_WAIT) / RANK_WINDOW),
                      F.floor((F.col("dropped") + LONGEST_IDLE) / RANK_WINDOW))
    end = F.col("half_hour") * F.lit(RANK_WINDOW)
    return (later.where(GRID_600.inside(F.col("cell_x"), F.col("cell_y"))).select("*", F.explode(ends).alias("half_hour"))
            .where(F.coalesce(end < F.least(-F.col("next_dropped"), -F.col("next_picked")), F.lit(True)))
            .select(F.timestamp_micros(end).alias("window_end"), "medallion", "cell_x", "cell_y"))


def idle_taxi_dispatch(trips: DataFrame) -> DataFrame:
    """Send each taxi idle at the end of a half hour to the nearest of that window's most profitable cells.

    The at most ten cells of a window travel as one array, so each taxi meets one row.  Ties go to the better rank.
    """
    areas = profitable_cells_top_ten(trips).groupBy("window_end").agg(
        F.collect_list(F.struct("rank", F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))).alias("areas"))

    def reach(area):
        across, down = area["x"] - F.col("cell_x"), area["y"] - F.col("cell_y")
        return F.struct((across * across + down * down).alias("distance"), area["rank"].alias("rank"),
                        area["x"].alias("x"), area["y"].alias("y"))

    nearest = F.array_min(F.transform("areas", reach)).alias("to")
    return (idle_at_window_ends(trips).join(areas, "window_end").select("window_end", "medallion", "cell_x", "cell_y", nearest)
            .select("window_end", "medallion", "cell_x", "cell_y", F.col("to.x").alias("target_x"),
                    F.col("to.y").alias("target_y"), F.col("to.rank").alias("target_rank")))


FLEET_UTILISATION_SQL = f"""
WITH trips AS (
  SELECT medallion, epoch_us(pickup_datetime) AS p, epoch_us(dropoff_datetime) AS d
  FROM taxi_trips WHERE pickup_datetime < dropoff_datetime),
stretch AS (
  SELECT medallion, min(p) AS p, max(d) AS d FROM (
    SELECT *, sum(CASE WHEN p <= reach THEN 0 ELSE 1 END) OVER (PARTITION BY medallion ORDER BY p, d
             ROWS UNBOUNDED PRECEDING) AS nr
    FROM (SELECT *, max(d) OVER (PARTITION BY medallion ORDER BY p, d
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM trips))
  GROUP BY medallion, nr),
part AS (
  SELECT medallion, TRUE AS busy, p AS a, d AS b FROM stretch
  UNION ALL
  SELECT * FROM (SELECT medallion, FALSE, d AS a, lead(p) OVER (PARTITION BY medallion ORDER BY p) AS b FROM stretch)
  WHERE b - a <= {LONGEST_IDLE}),
hourly AS (
  SELECT medallion, busy, h, least(b, (h + 1) * {HOUR}) - greatest(a, h * {HOUR}) AS us
  FROM (SELECT *, unnest(generate_series(a // {HOUR}, (b - 1) // {HOUR})) AS h FROM part))
SELECT make_timestamp(h * {HOUR}) AS hour_start, count(DISTINCT medallion) AS taxis,
  coalesce(sum(us) FILTER (busy), 0) / 1e6 AS occupied_secs, coalesce(sum(us) FILTER (NOT busy), 0) / 1e6 AS idle_secs,
  coalesce(sum(us) FILTER (busy), 0) / sum(us) AS utilisation
FROM hourly GROUP BY h"""

IDLE_TAXI_DISPATCH_SQL = f"""
WITH areas AS ({PROFITABLE_CELLS_TOP_TEN_SQL}),
trips AS (
  SELECT seq, medallion, pickup_datetime AS p, dropoff_datetime AS t, ending_cell_x AS cell_x, ending_cell_y AS cell_y
  FROM (SELECT *, {CELLS_600} FROM taxi_trips) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL),
last_trips AS (
  SELECT w.window_end, medallion, max(t) AS t, arg_max(cell_x, (t, seq)) AS cell_x, arg_max(cell_y, (t, seq)) AS cell_y
  FROM (SELECT DISTINCT window_end FROM areas) w JOIN
       (SELECT seq, medallion, t, coalesce(cell_x, 0) AS cell_x, coalesce(cell_y, 0) AS cell_y FROM trips) s ON s.t <= w.window_end
  GROUP BY ALL),
idle AS (
  SELECT * FROM last_trips l
  WHERE t BETWEEN window_end - INTERVAL 60 MINUTE AND window_end - INTERVAL 10 MINUTE
    AND cell_x BETWEEN 1 AND 600 AND cell_y BETWEEN 1 AND 600
    AND NOT EXISTS (SELECT 1 FROM trips o WHERE o.medallion = l.medallion AND o.p <= l.window_end AND o.t > l.window_end))
SELECT i.window_end, i.medallion, i.cell_x, i.cell_y, a.cell_x AS target_x, a.cell_y AS target_y, a.rank AS target_rank
FROM idle i JOIN areas a ON a.window_end = i.window_end
QUALIFY row_number() OVER (PARTITION BY i.window_end, i.medallion
  ORDER BY (a.cell_x - i.cell_x) ** 2 + (a.cell_y - i.cell_y) ** 2, a.rank) = 1"""
