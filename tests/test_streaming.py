"""Streaming forms on small made-up trip drops: order, lateness, batching and restarts."""

import pandas as pd
import pytest

from helpers import trip, trips_df
from ridestream.plans import idle, lateness, routes
from ridestream.schema import TAXI_TRIPS_SCHEMA
from ridestream.streaming import pipeline, steps


def frame(rows):
    return pd.DataFrame(rows)


def test_rising_chain_step_cases():
    cases = {(300, 600, 120, 900, 1200): 1, (300, 1200, 400, 500, 600): 0,
             (300, 200, 600, 900, 1200): 2, (300, 300, 600, 900): 0}
    for durations, chains in cases.items():
        step = steps.rising_chains()
        rows = frame({"seq": range(1, len(durations) + 1), "trip_time_in_secs": durations,
                      "start_cell_x": [1] * len(durations), "start_cell_y": [1] * len(durations)})
        out, _, _ = step.run(("m",), rows, step.init(), 0)
        assert len(out) == chains, durations


def test_no_pickup_waits_for_its_window():
    step = steps.no_pickup_within(15 * 60_000)
    first = frame({"seq": [1], "t_ms": [0], "start_cell_x": [1], "start_cell_y": [1],
                   "ending_cell_x": [2], "ending_cell_y": [2]})
    out, acc, wake = step.run(("m",), first, step.init(), 0)
    assert out == [] and wake == 15 * 60_000
    out, acc, _ = step.run(("m",), first.iloc[0:0], acc, 15 * 60_000)
    assert out == [(1, "m", 2, 2)]


def drop_files(spark, folder, parts):
    for part in parts:
        spark.createDataFrame(part, TAXI_TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def as_tuples(rows):
    cols = [f.name for f in TAXI_TRIPS_SCHEMA.fields]
    return [tuple(r[c] for c in cols) for r in rows]


# A made-up day of one taxi, a second taxi, and closing rows far in the future.
DAY = [trip(1, pickup=0, dropoff=10), trip(2, pickup=20, dropoff=30), trip(4, pickup=60, dropoff=65),
       trip(3, medallion="M2", pickup=25, dropoff=40), trip(5, pickup=150, dropoff=160),
       trip(6, medallion="M2", pickup=110, dropoff=130)]
LATE = trip(7, medallion="M2", pickup=10, dropoff=20)
CLOSING = [trip(100, medallion="Z", pickup=10**6, dropoff=10**6 + 1),
           trip(101, medallion="Z", pickup=10**6 + 120, dropoff=10**6 + 121),
           trip(102, medallion="Z", pickup=10**8, dropoff=10**8 + 1)]


@pytest.mark.parametrize("files", [1, 2, 4])
def test_stream_equals_batch_however_cut(spark, tmp_path, files):
    rows = DAY + [LATE] + CLOSING
    ordered = sorted(rows, key=lambda r: r["seq"])
    size = -(-len(ordered) // files)
    chunks = [as_tuples(ordered[i:i + size]) for i in range(0, len(ordered), size)]
    source = str(tmp_path / "source")
    drop_files(spark, source, chunks)
    got = pipeline.run_question(spark, "idle_gaps_next_trip", pipeline.trip_file_stream(spark, source, files_per_batch=1),
                                str(tmp_path / "work"))
    got = {(r.seq, r.next_seq, r.gap_ms) for r in got.collect() if r.seq < 100 and r.next_seq < 100}
    kept = lateness.on_time(trips_df(spark, DAY + [LATE]))
    want = {(r.seq, r.next_seq, r.gap_ms) for r in idle.idle_gaps_next_trip(kept).collect()}
    assert got == want
    assert (3, 6, 70 * 60_000) in got and all(7 not in pair[:2] for pair in got)


def test_late_row_goes_to_side_table(spark, tmp_path):
    source = str(tmp_path / "source")
    drop_files(spark, source, [as_tuples(DAY), as_tuples([trip(8, pickup=-300, dropoff=-200)])])
    on_time, late = pipeline.split_late(spark, pipeline.trip_file_stream(spark, source, files_per_batch=1), str(tmp_path / "w"))
    late_rows = spark.read.parquet(late).collect()
    assert [(r.seq, r.behind_secs) for r in late_rows] == [(8, (160 + 200) * 60)]
    assert spark.read.parquet(on_time).count() == len(DAY)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    rows = sorted(DAY + CLOSING, key=lambda r: r["seq"])
    drop_files(spark, source, [as_tuples(rows[:3])])
    pipeline.run_question(spark, "route_tips_running", pipeline.trip_file_stream(spark, source, files_per_batch=1), work)
    drop_files(spark, source, [as_tuples(rows[3:])])
    got = pipeline.run_question(spark, "route_tips_running", pipeline.trip_file_stream(spark, source, files_per_batch=1), work)
    got = sorted((r.seq, r.total_tips) for r in got.collect() if r.seq < 100)
    want = sorted((r.seq, r.total_tips) for r in routes.route_tips_running(trips_df(spark, DAY)).collect())
    assert got == want


def test_fleet_mean_alert_carries_across_batches(spark, tmp_path):
    # Gaps of 10, 30 and 85 minutes: means 10 and 20 minutes, one alert at trip 3.
    day = [trip(1, pickup=0, dropoff=10), trip(2, pickup=20, dropoff=30), trip(3, pickup=60, dropoff=65),
           trip(4, pickup=150, dropoff=160)]
    source = str(tmp_path / "source")
    drop_files(spark, source, [as_tuples(day[:2]), as_tuples(day[2:]), as_tuples(CLOSING)])
    got = pipeline.run_question(spark, "idle_mean_alerts", pipeline.trip_file_stream(spark, source, files_per_batch=1),
                                str(tmp_path / "work"))
    assert [(r.seq, r.mean_idle_time) for r in got.collect() if r.seq < 100] == [(3, 1_200_000.0)]


@pytest.mark.parametrize("keyed_state", [False, True])
def test_chains_and_no_pickup_streams_equal_batch(spark, tmp_path, keyed_state):
    from ridestream.plans import congestion, profit

    # Made-up: one taxi whose durations rise and fall, cut into three drops.
    durations = [300, 600, 120, 900, 1200, 200, 1300, 1400, 100, 1500]
    rows = [trip(i + 1, pickup=i * 40, dropoff=i * 40 + 10, duration=d) for i, d in enumerate(durations)]
    # The second taxi's trips arrive hours behind the newest drop-off: late, so dropped.
    rows += [trip(20, medallion="M2", pickup=0, dropoff=10), trip(21, medallion="M2", pickup=15, dropoff=20),
             trip(22, medallion="M3", pickup=360, dropoff=365), trip(23, medallion="M3", pickup=370, dropoff=375)]
    ordered = sorted(rows, key=lambda r: r["seq"])
    source = str(tmp_path / "source")
    drop_files(spark, source, [as_tuples(ordered[:4]), as_tuples(ordered[4:8]), as_tuples(ordered[8:]),
                               as_tuples(CLOSING)])
    for name, batch in (("congested_areas", congestion.congested_areas),
                        ("taxis_without_pickup", profit.taxis_without_pickup)):
        got = pipeline.run_question(spark, name, pipeline.trip_file_stream(spark, source, files_per_batch=1),
                                    str(tmp_path / f"work-{name}"), keyed_state=keyed_state)
        want = batch(lateness.on_time(trips_df(spark, rows))).collect()
        first = got.columns[0]
        assert sorted(tuple(r) for r in got.collect() if r[first] < 100) == sorted(tuple(r) for r in want)


def test_all_time_tops_on_the_stream(spark, tmp_path):
    from ridestream.plans import tips

    # Made-up: two taxis over two days, tips arriving in three drops.
    rows = [trip(1, medallion="A", pickup=0, dropoff=10, tip=5.0),
            trip(2, medallion="B", pickup=20, dropoff=30, tip=7.5),
            trip(3, medallion="A", pickup=40, dropoff=50, tip=3.0),
            trip(4, medallion="B", pickup=1500, dropoff=1510, tip=2.0),
            trip(5, medallion="A", pickup=1520, dropoff=1530, tip=9.0)]
    source = str(tmp_path / "source")
    drop_files(spark, source, [as_tuples(rows[:2]), as_tuples(rows[2:]), as_tuples(CLOSING)])
    best = pipeline.run_question(spark, "best_driver_day_overall", pipeline.trip_file_stream(spark, source, files_per_batch=1),
                                 str(tmp_path / "best")).collect()
    want = tips.best_driver_day_overall(trips_df(spark, rows)).collect()
    assert [(r.medallion, r.tips) for r in best] == [(r.medallion, r.tips) for r in want] == [("A", 9.0)]
    top = pipeline.run_question(spark, "route_counts_top_ten_overall", pipeline.trip_file_stream(spark, source, files_per_batch=1),
                                str(tmp_path / "top")).collect()
    want_top = routes.route_counts_top_ten_overall(trips_df(spark, rows)).collect()
    # Trips 2, 3 and 5 each have two trips of their route in the trailing 30 minutes.
    real = [r for r in top if r.seq < 100]
    assert [(r.rank, r.seq, r.n_trips) for r in real] == [(r.rank, r.seq, r.n_trips) for r in want_top]
    assert [(r.seq, r.n_trips) for r in top[:3]] == [(2, 2), (3, 2), (5, 2)]
