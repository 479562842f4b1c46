"""Trip audit: name what is wrong with each faulty trip before the questions run on the table.

Checks, in the order in which a trip's failures are listed:

- ``repeat``: an earlier row (smaller ``seq``) holds the same trip in all seventeen fields
- ``grid``: a cell of the 300 x 300 grid is missing or outside
- ``order``: the drop-off lies before the pickup
- ``duration``: the stated trip time is off by a second or more
- ``total``: the total amount is off its parts by more than half a cent
- ``overlap``: the taxi has another passenger during the trip

Null and NaN fail ``grid`` only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import MICROS_PER_SECOND, micros
from ridestream.functions.grid import CELL_COLUMNS, GRID_300, with_cells
from ridestream.operators.sequence import Running, next_in_sequence, running
from ridestream.plans.sqlparts import CELLS_300, IN_300
from ridestream.schema import TRIP_COLUMNS
from ridestream.sources import sinks

PARTS_OF_TOTAL = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]
TOTAL_TOLERANCE = 0.005


def first_of_each(trips: DataFrame) -> DataFrame:
    """The first row of every distinct trip; null equals null, NaN equals NaN and 0.0 equals -0.0."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.min("seq").alias("seq"))


def overlapping(trips: DataFrame) -> DataFrame:
    """``seq`` of the trips that share some time with another trip of their taxi; every trip ends after its pickup.

    In order of pickup, a trip meets an earlier one if any earlier drop-off lies behind its own pickup, and a later
    one if the very next pickup comes before its own drop-off.  So no trips are paired.
    """
    rows = trips.select("seq", "medallion", F.col("pickup_datetime").alias("t"), "dropoff_datetime")
    reached = running(rows, ["medallion"], [Running("busy_until", "max", F.col("dropoff_datetime"))], exclusive=True)
    followed = next_in_sequence(reached, "medallion", ["t"])
    return followed.where((F.col("busy_until") > F.col("t")) | (F.col("next_t") < F.col("dropoff_datetime"))).select("seq")


def audited(trips: DataFrame) -> DataFrame:
    """All trips with ``failed``, the names of the checks that they fail."""
    first = first_of_each(trips)
    in_use = first.where(F.col("pickup_datetime") < F.col("dropoff_datetime"))
    off_by = F.abs(F.col("trip_time_in_secs").cast("long") * MICROS_PER_SECOND
                   - (micros(F.col("dropoff_datetime")) - micros(F.col("pickup_datetime"))))
    parts = [F.col(c) for c in PARTS_OF_TOTAL]
    missing = F.abs(F.col("total_amount") - sum(parts[1:], parts[0]))
    checks = {
        "repeat": F.col("_first").isNull(),
        "grid": ~GRID_300.inside(*[F.col(c) for c in CELL_COLUMNS]),
        "order": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "duration": off_by >= MICROS_PER_SECOND,
        "total": ~F.isnan(missing) & (missing > TOTAL_TOLERANCE),
        "overlap": F.col("_overlap").isNotNull(),
    }
    marked = (with_cells(trips)
              .join(first.select("seq", F.lit(True).alias("_first")), "seq", "left")
              .join(overlapping(in_use).select("seq", F.lit(True).alias("_overlap")), "seq", "left"))
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in checks.items()]))
    return marked.select("seq", *TRIP_COLUMNS, failed.alias("failed"))


def separate_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Audit ``trips`` into the tables ``usable`` and ``quarantine`` of ``folder``; returns the quarantine as stored."""
    checked = audited(trips).persist(StorageLevel.DISK_ONLY)
    try:
        sinks.replace_table(checked.where(F.size("failed") == 0).drop("failed"), f"{folder}/usable")
        return sinks.replace_table(checked.where(F.size("failed") > 0), f"{folder}/quarantine")
    finally:
        checked.unpersist()


_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in TRIP_COLUMNS)

TRIP_AUDIT_SQL = f"""
WITH cells AS (SELECT *, {CELLS_300} FROM taxi_trips),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM taxi_trips b WHERE b.medallion = a.medallion AND b.seq < a.seq AND {_SAME}) AS again
  FROM cells a),
used AS (SELECT * FROM marked WHERE NOT again AND pickup_datetime < dropoff_datetime),
crowded AS (
  SELECT DISTINCT a.seq FROM used a JOIN used b ON a.medallion = b.medallion AND a.seq <> b.seq
   AND b.pickup_datetime < a.dropoff_datetime AND b.dropoff_datetime > a.pickup_datetime)
SELECT seq, failed FROM (
  SELECT seq, list_filter([
    CASE WHEN again THEN 'repeat' END,
    CASE WHEN ({IN_300}) IS NOT TRUE THEN 'grid' END,
    CASE WHEN dropoff_datetime < pickup_datetime THEN 'order' END,
    CASE WHEN abs(trip_time_in_secs::BIGINT * 1000000 - epoch_us(dropoff_datetime) + epoch_us(pickup_datetime)) >= 1000000
         THEN 'duration' END,
    CASE WHEN NOT isnan(total_amount - ({' + '.join(PARTS_OF_TOTAL)}))
          AND abs(total_amount - ({' + '.join(PARTS_OF_TOTAL)})) > {TOTAL_TOLERANCE} THEN 'total' END,
    CASE WHEN seq IN (SELECT seq FROM crowded) THEN 'overlap' END], lambda x: x IS NOT NULL) AS failed
  FROM marked) WHERE len(failed) > 0"""
