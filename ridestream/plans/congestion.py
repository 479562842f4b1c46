"""Congested areas: chains of four ever longer trips of one taxi.

From every in-grid trip e1, e2 is the taxi's first later trip with a strictly
longer duration, e3 the first after e2 longer than e2, and e4 likewise.  Trips
in between are skipped and nothing backtracks, so chains may share their tail.
The pickup cell of e1 marks a congested area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.operators.chains import follow, next_greater
from ridestream.plans.routes import in_grid_timed
from ridestream.plans.sqlparts import TRIPS_300_IN_GRID

CHAIN_LENGTH = 4


def chain_rows(trips: DataFrame) -> DataFrame:
    """In-grid timed trips with a known duration."""
    return in_grid_timed(trips).where(F.col("trip_time_in_secs").isNotNull())


def rising_chains(trips: DataFrame, length: int = CHAIN_LENGTH) -> DataFrame:
    """Per taxi, every chain of ``length`` trips of strictly rising duration."""
    rows = chain_rows(trips)
    chains = follow(next_greater(rows, "medallion", "trip_time_in_secs"), length - 1)
    named = chains.select(F.col("seq").alias("seq1"),
                          *[F.col(f"s{i}").alias(f"seq{i + 1}") for i in range(1, length)])
    return (named.join(rows.select(F.col("seq").alias("seq1"), "medallion"), "seq1")
            .select("medallion", *[f"seq{i}" for i in range(1, length + 1)]))


def congested_areas(trips: DataFrame, length: int = CHAIN_LENGTH) -> DataFrame:
    """The pickup cell of the first trip of every rising chain; one row per chain."""
    rows = chain_rows(trips)
    chains = follow(next_greater(rows, "medallion", "trip_time_in_secs"), length - 1)
    first = rows.select(F.col("seq").alias("first_seq"), "start_cell_x", "start_cell_y")
    return (chains.select(F.col("seq").alias("first_seq"), F.col(f"s{length - 1}").alias("last_seq"))
            .join(first, "first_seq")
            .select("first_seq", "last_seq", "start_cell_x", "start_cell_y"))


_NG = f"""
WITH r AS (
  SELECT seq, medallion, trip_time_in_secs AS v, start_cell_x, start_cell_y,
         row_number() OVER (PARTITION BY medallion ORDER BY t, seq) AS rn
  FROM ({TRIPS_300_IN_GRID}) WHERE trip_time_in_secs IS NOT NULL),
ng AS (
  SELECT a.seq, arg_min(b.seq, b.rn) AS ng
  FROM r a JOIN r b ON a.medallion = b.medallion AND b.rn > a.rn AND b.v > a.v
  GROUP BY a.seq)"""

RISING_CHAINS_SQL = f"""{_NG}
SELECT r.medallion, n1.seq AS seq1, n1.ng AS seq2, n2.ng AS seq3, n3.ng AS seq4
FROM ng n1 JOIN ng n2 ON n2.seq = n1.ng JOIN ng n3 ON n3.seq = n2.ng JOIN r ON r.seq = n1.seq"""

CONGESTED_AREAS_SQL = f"""{_NG}
SELECT n1.seq AS first_seq, n3.ng AS last_seq, r.start_cell_x, r.start_cell_y
FROM ng n1 JOIN ng n2 ON n2.seq = n1.ng JOIN ng n3 ON n3.seq = n2.ng JOIN r ON r.seq = n1.seq"""
