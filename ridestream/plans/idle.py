"""Idle time: the gaps between one taxi's trips, and fleet-wide alerts on them.

A gap runs from a trip's drop-off to the pickup of a later trip of the same
medallion; it is negative when the trips overlap.  Gaps are paired either
with the taxi's next trip only, or with every later trip less than an hour
away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, MINUTE, millis_between
from ridestream.operators import sequence, windows
from ridestream.sources.tables import timed

PAIR_HORIZON = HOUR
ALERT_WINDOW = HOUR
ALERT_SLIDE = MINUTE
IDLE_LIMIT_MS = 10 * 60 * 1000
MEAN_LIMIT_MS = 15 * 60 * 1000
GAP_RANGE_MS = (0, 60 * 60 * 1000)
IDLE_MESSAGE = "ALERT TIME IDLE BIGGER THAN 10 MINUTES: "


def next_trip_gaps(rows: DataFrame) -> DataFrame:
    """Every timed row paired with its taxi's next row; adds ``next_seq``, ``next_t`` and ``gap_ms``.

    A taxi's last row has no pair and is dropped.
    """
    paired = sequence.next_in_sequence(rows, "medallion", ["t", "pickup_datetime"])
    return (paired.where(F.col("next_seq").isNotNull())
            .withColumn("gap_ms", millis_between(F.col("next_pickup_datetime"), F.col("dropoff_datetime")))
            .drop("next_pickup_datetime"))


def idle_gaps_next_trip(trips: DataFrame) -> DataFrame:
    """Each trip with the same taxi's next trip and the idle gap in milliseconds."""
    rows = timed(trips).select("seq", "medallion", "t", "pickup_datetime", "dropoff_datetime")
    return next_trip_gaps(rows).select("seq", "next_seq", "medallion", "gap_ms")


def all_pair_gaps(trips: DataFrame) -> DataFrame:
    """Every pair of one taxi's trips less than an hour apart, with the gap and the later trip's time."""
    rows = timed(trips).select("seq", "medallion", "t", "pickup_datetime", "dropoff_datetime")
    pairs = sequence.pairs_within(rows, "medallion", PAIR_HORIZON,
                                  left=["dropoff_datetime"], right=["pickup_datetime"])
    return pairs.select(
        F.col("a_seq").alias("seq"), F.col("b_seq").alias("later_seq"), "medallion",
        millis_between(F.col("b_pickup_datetime"), F.col("a_dropoff_datetime")).alias("gap_ms"),
        F.col("b_t").alias("t"))


def idle_gaps_all_pairs(trips: DataFrame) -> DataFrame:
    """Each trip paired with every later trip of its taxi less than one hour later."""
    return all_pair_gaps(trips).select("seq", "later_seq", "medallion", "gap_ms")


def idle_ms_hopping(trips: DataFrame) -> DataFrame:
    """Fleet-wide idle milliseconds over trip pairs per hour window sliding by a minute.

    The pairs are never built.  A trip's gaps to the ``n`` earlier trips of its taxi add
    up to their summed age at its drop-off, less ``n`` times its own length.  Trips are
    summed per minute first; only these sums are copied into the sixty windows.
    """
    rows = timed(trips).select("seq", "medallion", "t", "pickup_datetime")
    summed = sequence.trailing_count(rows, ["medallion"], PAIR_HORIZON, out="_trips", age_ms="_age")
    later = summed.where((F.col("_trips") > 1) & F.col("pickup_datetime").isNotNull()).select(
        "t", (F.col("_trips") - 1).alias("_pairs"),
        (F.col("_age") + (F.col("_trips") - 1) * millis_between(F.col("pickup_datetime"), F.col("t"))).alias("_idle"))
    return windows.hopping(later, "t", ALERT_WINDOW, ALERT_SLIDE, [],
                           [F.sum("_pairs").alias("_n"), F.sum("_idle").alias("_s")],
                           [F.sum("_n").cast("long").alias("n_pairs"),
                            F.sum("_s").cast("long").alias("idle_ms")])


def idle_sum_alerts(trips: DataFrame) -> DataFrame:
    """Sliding hours whose summed idle time over trip pairs reaches ten minutes."""
    sums = idle_ms_hopping(trips).where(F.col("idle_ms") >= IDLE_LIMIT_MS)
    return sums.select(
        "window_start", "window_end", "idle_ms",
        F.concat(F.lit(IDLE_MESSAGE), F.floor(F.col("idle_ms") / 60000).cast("long").cast("string"))
        .alias("message"))


def idle_mean_alerts(trips: DataFrame) -> DataFrame:
    """Next-trip gaps of 0 to 60 minutes whose fleet-wide running mean exceeds 15 minutes.

    The running mean follows the order of the next trips; it is computed per
    hour slice of event time and stitched with the slices' totals, so no
    single task sees the whole fleet.
    """
    rows = timed(trips).select("seq", "medallion", "t", "pickup_datetime", "dropoff_datetime")
    lo, hi = GAP_RANGE_MS
    gaps = next_trip_gaps(rows).where(F.col("gap_ms").between(lo, hi)).select(
        F.col("next_seq").alias("seq"), F.col("next_t").alias("t"), "gap_ms")
    means = sequence.running(gaps, [], [sequence.Running("_sum", "sum", F.col("gap_ms")),
                                        sequence.Running("_n", "count", F.col("gap_ms"))])
    return (means.where(F.col("_sum") > F.lit(MEAN_LIMIT_MS) * F.col("_n"))
            .select("seq", (F.col("_sum").cast("double") / F.col("_n")).alias("mean_idle_time")))


_TIMED = """SELECT seq, medallion, dropoff_datetime AS t, pickup_datetime, dropoff_datetime
FROM taxi_trips WHERE dropoff_datetime IS NOT NULL"""

_NEXT = f"""
SELECT * FROM (
  SELECT seq, medallion, t, lead(seq) OVER w AS next_seq, lead(t) OVER w AS next_t,
         epoch_ms(lead(pickup_datetime) OVER w) - epoch_ms(dropoff_datetime) AS gap_ms
  FROM ({_TIMED}) WINDOW w AS (PARTITION BY medallion ORDER BY t, seq))
WHERE next_seq IS NOT NULL"""

_PAIRS = f"""
SELECT a.seq, b.seq AS later_seq, a.medallion,
       epoch_ms(b.pickup_datetime) - epoch_ms(a.dropoff_datetime) AS gap_ms, b.t AS t
FROM ({_TIMED}) a JOIN ({_TIMED}) b
  ON a.medallion = b.medallion AND (b.t > a.t OR (b.t = a.t AND b.seq > a.seq))
 AND epoch_us(b.t) - epoch_us(a.t) < {PAIR_HORIZON}"""

IDLE_GAPS_NEXT_TRIP_SQL = f"SELECT seq, next_seq, medallion, gap_ms FROM ({_NEXT})"

IDLE_GAPS_ALL_PAIRS_SQL = f"SELECT seq, later_seq, medallion, gap_ms FROM ({_PAIRS})"

IDLE_MS_HOPPING_SQL = f"""
WITH m AS (
  SELECT floor(epoch_us(t) / {ALERT_SLIDE})::BIGINT AS m, count(*) AS n, sum(gap_ms) AS s
  FROM ({_PAIRS}) WHERE gap_ms IS NOT NULL GROUP BY 1),
w AS (SELECT unnest(range(m - 59, m + 1)) AS w, n, s FROM m)
SELECT make_timestamp(w * {ALERT_SLIDE}) AS window_start,
       make_timestamp((w + 60) * {ALERT_SLIDE}) AS window_end,
       sum(n)::BIGINT AS n_pairs, sum(s)::BIGINT AS idle_ms
FROM w GROUP BY w"""

IDLE_SUM_ALERTS_SQL = f"""
SELECT window_start, window_end, idle_ms,
       '{IDLE_MESSAGE}' || (idle_ms // 60000)::VARCHAR AS message
FROM ({IDLE_MS_HOPPING_SQL}) WHERE idle_ms >= {IDLE_LIMIT_MS}"""

IDLE_MEAN_ALERTS_SQL = f"""
WITH k AS (SELECT * FROM ({_NEXT}) WHERE gap_ms BETWEEN 0 AND 3600000),
m AS (SELECT next_seq AS seq, sum(gap_ms) OVER w AS s, count(*) OVER w AS n
      FROM k WINDOW w AS (ORDER BY next_t, next_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, s / n AS mean_idle_time FROM m WHERE s > {MEAN_LIMIT_MS} * n"""
