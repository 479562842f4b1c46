"""Streaming forms of the questions, over the stream of on-time trips.

Every builder takes the on-time trip stream (the output of
:class:`ridestream.streaming.late.LateSplit`, read back as a file stream)
and returns an append-mode streaming DataFrame with the batch question's
columns.  Windowed questions use Spark's event-time windows, chained
aggregations and a stream-stream join.  The rising chains and the no-pickup
rule are also offered with the ordered per-key processor; by default they and
the other running per-row questions run per micro-batch instead
(:mod:`ridestream.streaming.microbatch`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.functions import grid as G
from ridestream.functions.eventtime import HOUR, slice_of
from ridestream.functions.money import dollars, exact_cents
from ridestream.plans.idle import IDLE_LIMIT_MS, IDLE_MESSAGE
from ridestream.plans.routes import with_lenient_values
from ridestream.streaming import steps
from ridestream.streaming.keyed import ordered_by_key

ROUTE = G.ROUTE
# Watermark delay: one second beyond the late-row rule, so no kept row is dropped.
WATERMARK = "3601 seconds"

# Later than any drop-off: the time of the row that ends a stream.
END = "9000-01-01 00:00:00"

_INT, _LONG, _DOUBLE = T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def timed(trips: DataFrame) -> DataFrame:
    """Event time ``t`` with the watermark every stateful step relies on."""
    return (trips.where(F.col("dropoff_datetime").isNotNull())
            .withColumn("t", F.col("dropoff_datetime"))
            .withWatermark("t", WATERMARK))


def _in_grid(trips: DataFrame, grid: G.Grid = G.GRID_300) -> DataFrame:
    return G.in_grid(G.with_cells(timed(trips), grid), grid)


def _window_cols(prefix: str = "window") -> list:
    return [F.col(f"{prefix}.start").alias("window_start"), F.col(f"{prefix}.end").alias("window_end")]


def daily_tips(trips: DataFrame) -> DataFrame:
    """Tips per taxi and UTC day, appended when the day closes."""
    rows = timed(trips)
    sums = rows.groupBy(F.window("t", "1 day"), "medallion").agg(
        F.coalesce(F.sum(exact_cents(F.col("tip_amount"))), F.lit(0)).alias("c"))
    return sums.select(*_window_cols(), "medallion", dollars(F.col("c")).alias("tips"))


def top_driver_per_window(trips: DataFrame, size: str = "30 minutes") -> DataFrame:
    """The best-tipped taxi of each window, appended once the window closes."""
    rows = timed(trips)
    sums = rows.groupBy(F.window("t", size), "medallion").agg(
        F.coalesce(F.sum(exact_cents(F.col("tip_amount"))), F.lit(0)).alias("c"))
    best = sums.groupBy(F.window("window", size)).agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("medallion"))).alias("b"))
    return best.select(*_window_cols(), F.col("b.medallion").alias("medallion"),
                       dollars(-F.col("b.neg")).alias("tips"))


def route_keys(trips: DataFrame) -> DataFrame:
    """Both textual labels of every in-grid trip's route, as rows arrive (no state)."""
    return _in_grid(trips).where(F.col("t") < END).select("seq", G.route_key_underscore().alias("key_underscore"),
                                  G.route_key_concat().alias("key_concat"))


def top_driver_per_day(trips: DataFrame) -> DataFrame:
    """The best-tipped taxi of each UTC day, appended once the day closes."""
    return top_driver_per_window(trips, "1 day")


def route_max_tip_per_batch(trips: DataFrame) -> DataFrame:
    """Largest lenient tip per route and 5-minute window."""
    rows = with_lenient_values(timed(trips))
    out = rows.groupBy(F.window("t", "5 minutes"), *ROUTE).agg(F.max("lenient_tip").alias("max_tip"))
    return out.select(*_window_cols(), *ROUTE, "max_tip")


def _top_routes(counts: DataFrame, size: str, n: int = 10) -> DataFrame:
    """Rank routes per window on a stream: gather, sort and slice per window."""
    item = F.struct((-F.col("n_trips")).alias("neg"), *[F.col(c) for c in ROUTE])
    ranked = counts.groupBy(F.window("window", size)).agg(
        F.slice(F.sort_array(F.collect_list(item)), 1, n).alias("top"))
    return (ranked.select(*_window_cols(), F.posexplode("top").alias("pos", "r"))
            .select("window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
                    *[F.col(f"r.{c}").alias(c) for c in ROUTE], (-F.col("r.neg")).cast("long").alias("n_trips")))


def top_routes_tumbling(trips: DataFrame, n: int = 10) -> DataFrame:
    """Top routes per 30-minute window, each window appended once when it closes."""
    counts = _in_grid(trips).groupBy(F.window("t", "30 minutes"), *ROUTE).agg(
        F.count(F.lit(1)).alias("n_trips"))
    return _top_routes(counts, "30 minutes", n)


def top_routes_hopping(trips: DataFrame, n: int = 10) -> DataFrame:
    """Top routes of the last 30 minutes every 5 minutes, with the half bounds test."""
    steps_ = with_lenient_values(timed(trips)).groupBy(F.window("t", "5 minutes"), *ROUTE).agg(
        F.sum("lenient_count").alias("c"))
    hops = steps_.groupBy(F.window("window", "30 minutes", "5 minutes"), *ROUTE).agg(
        F.sum("c").alias("n_trips"))
    item = F.struct((-F.col("n_trips")).alias("neg"), *[F.col(c) for c in ROUTE])
    ranked = hops.groupBy("window").agg(F.slice(F.sort_array(F.collect_list(item)), 1, n).alias("top"))
    return (ranked.select(*_window_cols(), F.posexplode("top").alias("pos", "r"))
            .select("window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
                    *[F.col(f"r.{c}").alias(c) for c in ROUTE], (-F.col("r.neg")).cast("long").alias("n_trips")))


def idle_sum_alerts(trips: DataFrame) -> DataFrame:
    """Idle-time alerts per sliding hour over trip pairs within an hour, appended per closed window."""
    rows = trips.where(F.col("dropoff_datetime").isNotNull()).withColumn("t", F.col("dropoff_datetime"))
    hour = slice_of(F.col("t"), HOUR)
    # Join on taxi and hour bucket, so that one busy taxi is spread over its hours;
    # the earlier trip is offered to its own hour and the next.
    a = rows.select(F.col("medallion").alias("a_med"), F.col("t").alias("a_t"), F.col("seq").alias("a_seq"),
                    F.col("dropoff_datetime").alias("a_drop"),
                    F.explode(F.array(hour, hour + 1)).alias("a_hour")).withWatermark("a_t", WATERMARK)
    b = rows.select(F.col("medallion").alias("b_med"), F.col("t").alias("b_t"), F.col("seq").alias("b_seq"),
                    F.col("pickup_datetime").alias("b_pick"), hour.alias("b_hour")).withWatermark("b_t", WATERMARK)
    cond = ((F.col("a_med") == F.col("b_med")) & (F.col("a_hour") == F.col("b_hour"))
            & (F.col("b_t") >= F.col("a_t"))
            & (F.col("b_t") < F.col("a_t") + F.expr("INTERVAL 1 HOUR"))
            & ((F.col("b_t") > F.col("a_t")) | (F.col("b_seq") > F.col("a_seq"))))
    pairs = a.join(b, cond).select(
        "b_t", (F.unix_millis("b_pick") - F.unix_millis("a_drop")).alias("gap_ms")).where(
        F.col("gap_ms").isNotNull())
    minutes = pairs.groupBy(F.window("b_t", "1 minute")).agg(F.sum("gap_ms").alias("s"))
    hours = minutes.groupBy(F.window("window", "60 minutes", "1 minute")).agg(
        F.sum("s").cast("long").alias("idle_ms"))
    return (hours.where(F.col("idle_ms") >= IDLE_LIMIT_MS)
            .select(*_window_cols(), "idle_ms",
                    F.concat(F.lit(IDLE_MESSAGE), F.floor(F.col("idle_ms") / 60000).cast("long").cast("string"))
                    .alias("message")))


def congested_areas(trips: DataFrame) -> DataFrame:
    """Chains of four ever longer trips per taxi, reported at the first trip's pickup cell."""
    rows = _in_grid(trips).where(F.col("trip_time_in_secs").isNotNull())
    out = _schema(("first_seq", _LONG), ("last_seq", _LONG), ("start_cell_x", _INT), ("start_cell_y", _INT))
    return ordered_by_key(rows, ["medallion"], ["trip_time_in_secs", "start_cell_x", "start_cell_y"],
                          steps.rising_chains(), out)


def taxis_without_pickup(trips: DataFrame) -> DataFrame:
    """Trips after which the taxi starts no trip from the drop-off cell within 15 minutes."""
    rows = _in_grid(trips, G.GRID_600)
    out = _schema(("seq", _LONG), ("medallion", T.StringType()), ("cell_x", _INT), ("cell_y", _INT))
    return ordered_by_key(rows, ["medallion"], [*ROUTE], steps.no_pickup_within(15 * 60_000), out)


def profitability(profit: DataFrame, empty: DataFrame) -> DataFrame:
    """Join profit rows and empty counts of one cell less than 15 minutes apart."""
    p = profit.select(F.col("cell_x").alias("p_x"), F.col("cell_y").alias("p_y"), F.col("seq").alias("profit_seq"),
                      "profit", F.col("t").alias("t_p")).withWatermark("t_p", WATERMARK)
    e = empty.select(F.col("cell_x").alias("e_x"), F.col("cell_y").alias("e_y"), "empty_seq", "empty_taxis",
                     F.col("t").alias("t_e")).withWatermark("t_e", WATERMARK)
    cond = ((F.col("p_x") == F.col("e_x")) & (F.col("p_y") == F.col("e_y"))
            & (F.col("t_p") > F.col("t_e") - F.expr("INTERVAL 15 MINUTES"))
            & (F.col("t_p") < F.col("t_e") + F.expr("INTERVAL 15 MINUTES")))
    return p.join(e, cond).select(F.col("p_x").alias("cell_x"), F.col("p_y").alias("cell_y"), "profit_seq",
                                  "empty_seq", (F.col("profit") / F.col("empty_taxis")).alias("profitability"))
