import random

import numpy as np

from helpers import trip, trips_df
from ridestream.plans import forecast


def synthetic(spark, n=30, constant_distance=False, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fare = rnd.randrange(300, 6000) / 100
        dist = 2.0 if constant_distance else rnd.randrange(10, 2000) / 100
        duration = rnd.randrange(60, 3600)
        tip = round(0.5 + 0.2 * fare, 2)
        rows.append(trip(i + 1, pickup=i, dropoff=i + 1, duration=duration, fare=fare,
                         distance=dist, tip=tip))
    return rows


def test_exact_model_recovers_coefficients(spark):
    rows = synthetic(spark)
    fits = forecast.tip_regression_rolling(trips_df(spark, rows), confidence=False).orderBy("seq").collect()
    assert [f.seq for f in fits] == [15, 30]
    for f in fits:
        # tips are rounded to cents, so the fit is exact only to rounding noise
        assert abs(f.beta0 - 0.5) < 0.01 and abs(f.beta3 - 0.2) < 0.001
        assert abs(f.beta1) < 1e-4 and abs(f.beta2) < 1e-3


def test_constant_input_gives_nulls(spark):
    rows = synthetic(spark, constant_distance=True)
    fits = forecast.tip_regression_rolling(trips_df(spark, rows), confidence=False).collect()
    assert all(f.beta0 is None and f.stderr is None for f in fits)


def test_small_cap_matches_least_squares(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        fare = rnd.randrange(300, 6000) / 100
        rows.append(trip(i + 1, pickup=i, dropoff=i + 1, duration=rnd.randrange(60, 3600), fare=fare,
                         distance=rnd.randrange(10, 2000) / 100, tip=rnd.randrange(0, 1000) / 100))
    fits = {f.seq: f for f in forecast.tip_regression_rolling(
        trips_df(spark, rows), max_rows=40, confidence=False).collect()}
    X = np.array([[1, r["trip_time_in_secs"], r["trip_distance"], r["fare_amount"]] for r in rows])
    y = np.array([r["tip_amount"] for r in rows])
    for k in range(15, 121, 15):
        lo = max(0, k - 40)
        b, *_ = np.linalg.lstsq(X[lo:k], y[lo:k], rcond=None)
        res = y[lo:k] - X[lo:k] @ b
        se = np.sqrt(res @ res / (k - lo - 4))
        f = fits[k]
        assert f.n == k - lo
        np.testing.assert_allclose([f.beta0, f.beta1, f.beta2, f.beta3, f.stderr], [*b, se], rtol=1e-8, atol=1e-12)


def test_full_fit_equals_last_rolling_fit_before_test(spark):
    rows = synthetic(spark, n=45, seed=2)
    for r in rows:
        r["tip_amount"] = round(r["tip_amount"] + random.Random(r["seq"]).random(), 2)
    df = trips_df(spark, rows)
    full = forecast.tip_regression_full(df).first()
    last = forecast.tip_regression_rolling(df, confidence=False).orderBy("seq").collect()[-1]
    assert full.n == 45
    for c in ("beta0", "beta1", "beta2", "beta3", "stderr"):
        assert abs(full[c] - last[c]) < 1e-9 * max(1, abs(full[c]))


def test_forecast_uses_own_inputs(spark):
    rows = synthetic(spark, n=45, seed=4)
    df = trips_df(spark, rows)
    fits = {f.seq: f for f in forecast.tip_regression_rolling(df).collect()}
    for f in forecast.tip_forecast(df).collect():
        fit, r = fits[f.seq], rows[f.seq - 1]
        want = (fit.beta0 + fit.beta1 * r["trip_time_in_secs"] + fit.beta2 * r["trip_distance"]
                + fit.beta3 * r["fare_amount"] + fit.stderr)
        assert abs(f.forecast - want) < 1e-9 and f.medallion == "M1"


def test_full_fit_agrees_with_spark_ml(spark):
    import os

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from ridestream.sources.tables import read_trips

    trips = read_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    ours = forecast.tip_regression_full(trips).first()
    rows = VectorAssembler(inputCols=["trip_time_in_secs", "trip_distance", "fare_amount"],
                           outputCol="features").transform(forecast.eligible(trips))
    model = LinearRegression(featuresCol="features", labelCol="tip_amount", solver="normal",
                             regParam=0.0, standardization=False).fit(rows)
    np.testing.assert_allclose([ours.beta0, ours.beta1, ours.beta2, ours.beta3],
                               [model.intercept, *model.coefficients], rtol=1e-6, atol=1e-9)


def test_dependent_inputs_give_nulls(spark):
    rows = synthetic(spark, n=40)
    for r in rows:
        r["fare_amount"] = round(2.5 + 3 * r["trip_distance"] + 0.01 * r["trip_time_in_secs"], 2)
    trips = trips_df(spark, rows)
    fits = forecast.tip_regression_rolling(trips, every=1, confidence=False).collect()
    fits += forecast.tip_regression_full(trips).collect()
    assert all(f.beta0 is None for f in fits)


def test_fine_distances_count_in_full(spark):
    rnd = random.Random(8)
    rows = [trip(i + 1, pickup=i, dropoff=i + 1, duration=rnd.randrange(60, 3600), fare=rnd.randrange(300, 6000) / 100,
                 distance=rnd.randrange(1, 60) / 1000, tip=rnd.randrange(0, 1000) / 100) for i in range(30)]
    fit = forecast.tip_regression_rolling(trips_df(spark, rows), confidence=False).orderBy("seq").collect()[-1]
    X = np.array([[1, r["trip_time_in_secs"], r["trip_distance"], r["fare_amount"]] for r in rows])
    b, *_ = np.linalg.lstsq(X, np.array([r["tip_amount"] for r in rows]), rcond=None)
    np.testing.assert_allclose([fit.beta0, fit.beta1, fit.beta2, fit.beta3], b, rtol=1e-7)


def least_squares(rows, lo, hi):
    """Coefficients and standard error of rows ``lo`` to ``hi`` by numpy."""
    X = np.array([[1, r["trip_time_in_secs"], r["trip_distance"], r["fare_amount"]] for r in rows[lo:hi]])
    y = np.array([r["tip_amount"] for r in rows[lo:hi]])
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    return [*b, np.sqrt(((y - X @ b) ** 2).sum() / (hi - lo - 4))]


def test_huge_amounts_count_and_do_not_outlive_their_window(spark):
    rows = synthetic(spark, n=150, seed=6)
    rnd = random.Random(1)
    for r in rows:
        r["tip_amount"] += rnd.random()
    rows[20]["fare_amount"], rows[21]["tip_amount"] = 5e16, 9e17
    trips = trips_df(spark, rows)
    fits = forecast.tip_regression_rolling(trips, max_rows=30, confidence=False).orderBy("seq").collect()
    assert [(f.seq, f.n) for f in fits] == [(k, min(k, 30)) for k in range(15, 151, 15)]
    for f in fits:
        if f.seq - f.n > 21 or f.seq <= 20:
            want = least_squares(rows, f.seq - f.n, f.seq)
            np.testing.assert_allclose([f.beta0, f.beta1, f.beta2, f.beta3, f.stderr], want, rtol=1e-7, atol=1e-10)
    assert forecast.tip_regression_full(trips).first().n == 150


def test_weird_tips_are_judged_by_the_last_fit_before_them(spark):
    rows = synthetic(spark, n=95, seed=9)
    rnd = random.Random(4)
    for r in rows:
        r["tip_amount"] = round(r["tip_amount"] + rnd.random(), 2)
    rows[40]["tip_amount"] = 99.0
    rows[5]["tip_amount"] = 50.0
    trips = trips_df(spark, rows)
    fits = {f.seq: f for f in forecast.tip_regression_rolling(trips, max_rows=40).collect()}
    want = {}
    for k, r in enumerate(rows, 1):
        fit = fits.get((k - 1) // 15 * 15)
        if fit:
            limit = (fit.beta0 + fit.beta1 * r["trip_time_in_secs"] + fit.beta2 * r["trip_distance"]
                     + fit.beta3 * r["fare_amount"] + fit.stderr)
            if r["tip_amount"] > limit:
                want[k] = (fit.seq, round(limit, 6))
    got = {w.seq: (w.fit_seq, round(w.forecast, 6)) for w in forecast.weird_tips(trips, max_rows=40).collect()}
    assert got == want and 41 in got and min(got) > 15
