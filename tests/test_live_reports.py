"""The lateness report and the fleet board on streams. All trips and messages are made up for the tests."""

import random
import time
from datetime import timedelta

import pytest

from helpers import BASE, trip, trips_df
from ridestream.schema import TRIP_LINES_SCHEMA
from ridestream.streaming import fleetboard, lateness, pipeline


def brute_report(rows):
    newest, lags = None, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        drop = r["dropoff_datetime"]
        if drop is None:
            continue
        lag = 0 if newest is None else max(0, int((newest - drop).total_seconds()))
        newest = drop if newest is None else max(newest, drop)
        lags.setdefault(drop.replace(minute=0, second=0), []).append(lag)

    def reached(values, percent):
        return next(v for i, v in enumerate(sorted(values), 1) if 100 * i >= percent * len(values))

    return {hour.replace(tzinfo=None): (len(v), sum(x > 3600 for x in v), reached(v, 50), reached(v, 99), max(v))
            for hour, v in lags.items()}


@pytest.mark.parametrize("cuts", [[400], [60, 61, 200, 400]])
def test_lateness_report_does_not_depend_on_batches(spark, tmp_path, cuts):
    draw = random.Random(3)
    rows = [trip(i, pickup=0, dropoff=i + draw.choice([0, 0, 3, -50, -200]), duration=60) for i in range(400)]
    rows[7]["dropoff_datetime"] = None
    source, work, done = str(tmp_path / "source"), str(tmp_path / "work"), 0
    for cut in cuts:
        trips_df(spark, rows[done:cut]).coalesce(1).write.mode("append").parquet(source)
        done = cut
        report = lateness.late_trips_by_hour(spark, pipeline.trip_file_stream(spark, source), work)
    closed = {r.hour_start: tuple(r)[1:] for r in report.collect()}
    want = brute_report(rows)
    last = max(r["dropoff_datetime"] for r in rows if r["dropoff_datetime"]).replace(tzinfo=None)
    assert closed == {hour: row for hour, row in want.items() if hour + timedelta(hours=2) <= last}
    lateness.HourlyLateness(work).close(spark)
    assert {r.hour_start: tuple(r)[1:] for r in lateness.HourlyLateness(work).read(spark).collect()} == want


def message(number, taxi, minute, partition=0, bad=False):
    drop = BASE + timedelta(minutes=minute)
    line = f"{taxi},H,2015-01-05 00:00:00,{drop:%Y-%m-%d %H:%M:%S},60,1,-73.9,40.7,{number},0.0,CRD,1,1,1,1,0,4"
    return number, partition, number, BASE + timedelta(seconds=number), None, "no trip" if bad else line


MESSAGES = [message(1, "A", 10), message(2, "B", 30, 1), message(3, "A", 5), message(4, "C", 30, 1), message(5, "B", 30),
            message(6, "D", 20, 1), message(7, "D", 99, bad=True), message(8, "E", 21)]
BOARD = {"A": (1.0, 1200, True), "B": (2.0, 0, False), "C": (4.0, 0, False), "D": (6.0, 600, True), "E": (8.0, 540, False)}


def as_board(frame):
    return {r.medallion: (r.dropoff_longitude, r.idle_secs, r.alert) for r in frame.collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6, 7], [7, 4, 3, 5, 6, 1, 0, 2]])
def test_board_is_the_same_however_partitions_interleave(spark, tmp_path, order):
    source, work = str(tmp_path / "topic"), str(tmp_path / "work")
    for part in (order[:3], order[3:6], order[6:]):
        spark.createDataFrame([MESSAGES[i] for i in part], TRIP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        board = fleetboard.idle_taxis(spark, pipeline.topic_file_stream(spark, source), work)
    assert as_board(board) == BOARD


def test_board_keeps_running_until_stopped(spark, tmp_path):
    source, work = str(tmp_path / "topic"), str(tmp_path / "work")
    spark.createDataFrame(MESSAGES[:2], TRIP_LINES_SCHEMA).coalesce(1).write.parquet(source)
    query, board = fleetboard.keep_board(pipeline.topic_file_stream(spark, source), work, every="1 second")
    try:
        query.processAllAvailable()
        assert set(as_board(board.read(spark))) == {"A", "B"}
        spark.createDataFrame(MESSAGES[2:], TRIP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1)
        query.processAllAvailable()
        assert query.isActive and as_board(board.read(spark)) == BOARD
    finally:
        query.stop()
