"""The audit, the use of the fleet, the dispatch of idle taxis and the tip model. All trips are made up for the tests."""

import math
import random

import oracle
from helpers import at, trip, trips_df
from ridestream.plans import audit, fleet, tipmodel
from ridestream.sources import sinks
from ridestream.sources.tables import read_trips


def test_each_fault_is_named(spark, tmp_path):
    trips = trips_df(spark, [
        trip(1), trip(2), trip(3, pickup=10, dropoff=20), trip(4, "M2", total_amount=99.0, duration=601),
        trip(5, "M2", pickup=5, dropoff=8, pick=(None, 40.7)), trip(6, "M2", pickup=8, dropoff=7, tip=float("nan")),
        trip(7, "M3", pickup=0, dropoff=0), trip(8, "M3", pickup=-5, dropoff=5), trip(9, "M4", tip=None, fare=None),
        trip(10, "M5", pickup=0, dropoff=60), trip(11, "M5", pickup=1, dropoff=2), trip(12, "M5", pickup=50, dropoff=70)])
    folder = str(tmp_path)
    faulty = {r.seq: r.failed for r in audit.separate_trips(trips, folder).collect()}
    assert faulty == {2: ["repeat"], 4: ["duration", "total", "overlap"], 5: ["grid", "overlap"], 6: ["order"],
                      10: ["overlap"], 11: ["overlap"], 12: ["overlap"]}
    usable = sinks.read_table(spark, f"{folder}/usable")
    assert usable.columns == trips.columns and {r.seq for r in usable.collect()} == {1, 3, 7, 8, 9}


def test_fleet_hours(spark):
    rows = [trip(1, pickup=0, dropoff=30), trip(2, pickup=10, dropoff=20), trip(3, pickup=10, dropoff=20),
            trip(4, pickup=50, dropoff=70), trip(5, pickup=131, dropoff=140), trip(6, "M2", pickup=59, dropoff=59.5),
            trip(7, "M3", pickup=5, dropoff=5)]
    got = sorted((r.hour_start.minute, r.taxis, r.occupied_secs, r.idle_secs)
                 for r in fleet.fleet_utilisation(trips_df(spark, rows)).collect())
    assert got == [(0, 1, 540.0, 0.0), (0, 1, 600.0, 0.0), (0, 2, 2430.0, 1200.0)]


def test_idle_taxis_match_a_plain_search(spark):
    rnd = random.Random(5)
    rows = []
    for seq in range(1, 121):
        start = rnd.randrange(0, 60) * 10
        rows.append(trip(seq, f"M{rnd.randrange(4)}", pickup=start, dropoff=start + rnd.choice([-5, 0, 5, 10, 20, 45])))
    want = set()
    for half in range(1, 30):
        end = at(30 * half)
        for taxi in {r["medallion"] for r in rows}:
            own = [r for r in rows if r["medallion"] == taxi]
            done = [r for r in own if r["dropoff_datetime"] <= end]
            away = any(r["pickup_datetime"] <= end < r["dropoff_datetime"] for r in own)
            if done and not away and 600 <= (end - max(r["dropoff_datetime"] for r in done)).total_seconds() <= 3600:
                want.add((end.timestamp(), taxi))
    got = fleet.idle_at_window_ends(trips_df(spark, rows)).collect()
    assert want and sorted((r.window_end.timestamp(), r.medallion) for r in got) == sorted(want)


def test_tip_model_halves_the_error_and_keeps_its_laws(spark, tmp_path):
    trips = read_trips(spark, oracle.data_dir("sf0.01"))
    folder = str(tmp_path / "model")
    scored = {r.seq: r for r in tipmodel.tip_model(trips, folder).collect()}
    earlier, later = tipmodel.split_trips(trips)
    middle = earlier.selectExpr("percentile(tip_amount, 0.5)").first()[0]
    assert len(scored) == later.count()
    error = sum(abs(r.predicted_tip - r.tip_amount) for r in scored.values())
    assert error <= 0.5 * sum(abs(middle - r.tip_amount) for r in scored.values())
    few = later.where("seq % 7 = 0").selectExpr("seq", "t", "payment_type", "fare_amount", "0.0D AS tip_amount")
    for r in tipmodel.predict(few, sinks.read_table(spark, folder)).collect():
        assert r.predicted_tip == scored[r.seq].predicted_tip


def test_tip_model_always_answers(spark, tmp_path):
    odd = [trip(i, dropoff=20 + i, fare=fare, tip=1.0, payment_type=kind) for i, (fare, kind) in enumerate(
        [(None, "CRD"), (math.nan, None), (math.inf, "new"), (-5.0, ""), (1e300, " crd "), (10.0, "new")])]
    rows = [trip(100 + i, tip=2.0) for i in range(20)] + [trip(200 + i, tip=math.nan) for i in range(4)] + odd
    got = {r.seq: r.predicted_tip for r in tipmodel.tip_model(trips_df(spark, rows), str(tmp_path / "a")).collect()}
    assert got == {i: 2.0 for i in range(6)}
    assert [r.predicted_tip for r in tipmodel.tip_model(trips_df(spark, rows[:1]), str(tmp_path / "b")).collect()] == [0.0]
    assert tipmodel.tip_model(trips_df(spark, rows).limit(0), str(tmp_path / "c")).count() == 0
