"""Tip forecast: a rolling regression of tip on trip time, distance and fare.

Every 15th eligible trip (in ``(t, seq)`` order) refits ordinary least
squares over the last 25,000 eligible trips, that trip included.  After the
fit, coefficients that fail a two-sided t-test at 95 % are set to zero.  The
forecast of the refit trip is its fitted tip plus one standard error.  The same forecast
from the last fit before a trip tells whether its tip is unusually high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.operators.regression import COEFFICIENTS, full_fit, numbered, numbered_fits
from ridestream.sources.tables import timed

EVERY = 15
MAX_ROWS = 25_000
INPUTS = ["tip_amount", "trip_time_in_secs", "trip_distance", "fare_amount"]
REGRESSORS = ["trip_time_in_secs", "trip_distance", "fare_amount"]


def eligible(trips: DataFrame) -> DataFrame:
    """Timed trips with all four model inputs."""
    return timed(trips).na.drop(subset=INPUTS)


def model_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns to ``keep`` and the inputs of the fit as doubles."""
    return rows.select(*keep, *[F.col(c).cast("double").alias(x) for c, x in
                                zip([*REGRESSORS, "tip_amount"], ["x1", "x2", "x3", "y"])])


def forecast_tip() -> Column:
    """Fitted tip plus one standard error, from the coefficients and a trip's own inputs."""
    terms = [F.col(f"beta{i}") * F.col(c) for i, c in enumerate(REGRESSORS, 1)]
    return F.col("beta0") + sum(terms[1:], terms[0]) + F.col("stderr")


def tip_regression_rolling(trips: DataFrame, every: int = EVERY, max_rows: int = MAX_ROWS,
                           confidence: bool = True) -> DataFrame:
    """The rolling fits: ``seq, n, beta0..beta3, stderr`` at every refit row."""
    rows = numbered(model_rows(eligible(trips), "seq", "t"))
    return numbered_fits(rows.drop("t"), every, max_rows, confidence).select("seq", "n", *COEFFICIENTS)


def fitted_trips(rows: DataFrame, every: int = EVERY, max_rows: int = MAX_ROWS, above: int = 0) -> DataFrame:
    """``seq, medallion, forecast`` of every refit trip numbered above ``above``, from eligible trips numbered ``k``."""
    fits = numbered_fits(model_rows(rows, "k", "seq", "medallion", *REGRESSORS), every, max_rows, True, above)
    return fits.select("seq", "medallion", forecast_tip().alias("forecast"))


def tip_forecast(trips: DataFrame, every: int = EVERY, max_rows: int = MAX_ROWS) -> DataFrame:
    """Fitted tip plus one standard error for every refit trip, from its own inputs."""
    return fitted_trips(numbered(eligible(trips).select("seq", "t", "medallion", *INPUTS)), every, max_rows)


def weird_tips(trips: DataFrame, every: int = EVERY, max_rows: int = MAX_ROWS) -> DataFrame:
    """Trips whose tip exceeds the forecast of the last fit before them.

    Trip ``k`` meets the fit at the largest multiple of ``every`` below ``k``, so no trip is judged by a
    fit that includes it, and the trips up to the first fit are not judged.  ``fit_seq`` is the last trip of that fit.
    """
    rows = numbered(eligible(trips).select("seq", "t", "medallion", *INPUTS))
    fits = numbered_fits(model_rows(rows, "k", "seq"), every, max_rows, True).select(
        (F.col("k") / every).cast("long").alias("fit"), F.col("seq").alias("fit_seq"), *COEFFICIENTS)
    judged = rows.withColumn("fit", F.floor((F.col("k") - 1) / every)).join(fits, "fit")
    return (judged.select("seq", "medallion", "tip_amount", forecast_tip().alias("forecast"), "fit_seq")
            .where(F.col("tip_amount") > F.col("forecast")))


def tip_regression_full(trips: DataFrame) -> DataFrame:
    """One fit over all eligible trips, with no coefficient test."""
    return full_fit(model_rows(eligible(trips)))
