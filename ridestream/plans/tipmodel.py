"""Tip model: learn from earlier trips what later ones will tip.

A tip follows the way of payment and the fare: cash tips are mostly not recorded, card tips are a share of the
fare.  The model is a small table with the median share and the median tip of each way of payment, and of all
trips for the others.  Medians serve the mean absolute error best and don't mind wild values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.operators.regression import numbered
from ridestream.sources import sinks
from ridestream.sources.tables import timed

# A way of payment needs this share of the training trips for a row of its own, so the model has at most 1,001 rows.
LEAST_SHARE = 0.001
# Fares outside this range (dollars) are taken for errors and don't scale a tip.
FARES = (0.01, 10_000.0)
# Highest tip, as a multiple of the fare and in dollars, that a median can take.
HIGHEST_RATE, HIGHEST_TIP = 10.0, 1_000.0


def payment() -> Column:
    """The way of payment without case and outer blanks; null is one of its own."""
    return F.coalesce(F.upper(F.trim("payment_type")), F.lit(""))


def usable_fare() -> Column:
    return F.when(F.col("fare_amount").between(*FARES), F.col("fare_amount"))


def rounded_median(value: Column, highest: float, digits: int) -> Column:
    """Exact median over rounded values; a task holds counts of the few that are possible, however many rows there are."""
    return F.percentile(F.round(F.least(F.greatest(value, F.lit(0.0)), F.lit(highest)), digits), 0.5)


def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first four fifths of the trips with a known tip, in ``(t, seq)`` order, and the others."""
    rows = numbered(timed(trips).where(F.col("tip_amount").isNotNull()).select(
        "seq", "t", "payment_type", "fare_amount", "tip_amount"))
    n = rows.count()
    return rows.where(F.col("k") * 5 <= n * 4), rows.where(F.col("k") * 5 > n * 4)


def train(trips: DataFrame) -> DataFrame:
    """The model: ``payment`` (null for all trips), ``rate``, ``tip``, ``trips``."""
    known = trips.where(~F.isnan("tip_amount")).select(payment().alias("payment"), usable_fare().alias("fare"), "tip_amount")
    found = [F.count("*").alias("trips"),
             rounded_median(F.col("tip_amount") / F.col("fare"), HIGHEST_RATE, 3).alias("rate"),
             rounded_median(F.col("tip_amount"), HIGHEST_TIP, 2).alias("tip")]
    common = known.groupBy("payment").agg(*found).where(F.col("trips") >= known.count() * LEAST_SHARE)
    return common.unionByName(known.agg(*found).withColumn("payment", F.lit(None).cast("string")))


def predict(trips: DataFrame, model: DataFrame) -> DataFrame:
    """``seq, tip_amount, predicted_tip``: the usual share of the fare or, without a usable fare, the usual tip."""
    rest = model.where(F.col("payment").isNull())
    own = F.broadcast(model.where(F.col("payment").isNotNull()))

    def usual(name: str) -> Column:
        return F.coalesce(F.col(name), rest.select(name).scalar())

    guess = F.coalesce(usual("rate") * usable_fare(), usual("tip"), F.lit(0.0))
    return (trips.select("seq", "tip_amount", "fare_amount", payment().alias("payment")).join(own, "payment", "left")
            .select("seq", "tip_amount", guess.alias("predicted_tip")))


def tip_model(trips: DataFrame, folder: str) -> DataFrame:
    """Train on the earlier trips, save the model as the newest one of ``folder``, and predict the later trips with it."""
    earlier, later = split_trips(trips)
    sinks.replace_table(train(earlier).coalesce(1), folder)
    return predict(later, sinks.read_table(trips.sparkSession, folder))
