"""The merged trip table and the repair of published rankings. All trips are made up for the tests."""

from collections import Counter

from helpers import trip, trips_df
from ridestream.plans import corrections, ingest, lateness, profit, routes, triptable
from ridestream.sources import sinks


def test_one_row_per_trip_over_all_feeds(spark, tmp_path):
    same = [trip(1), trip(2), trip(3, tip=0.0), trip(4, tip=-0.0), trip(5, tip=None), trip(6, tip=float("nan")),
            trip(7, tip=float("nan")), trip(8, payment_type="crd"), trip(9, pick=(None, None)), trip(10, pick=(0.0, 0.0))]
    typed = trips_df(spark, same)
    lines = ingest.trips_encode(trips_df(spark, [trip(1), trip(2, medallion="M2"), trip(3, pick=(0.0, 0.0))])).collect()
    topic = spark.createDataFrame([(i, 0, i, same[0]["pickup_datetime"], r.line) for i, r in enumerate(lines)],
                                  "msg_id long, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_value string")
    files = spark.createDataFrame([("f", 1, lines[0].line), ("f", 2, lines[0].line), ("f", 3, "no trip")],
                                  "file_name string, line_no int, line string")
    rows = triptable.merged_trips(typed, topic, files).collect()
    assert Counter((r.feed_rows, r.topic_rows, r.file_rows) for r in rows) == Counter(
        [(2, 1, 2), (2, 0, 0), (1, 0, 0), (2, 0, 0), (1, 0, 0), (1, 0, 0), (1, 1, 0), (0, 1, 0)])
    folder = str(tmp_path / "table")
    for stored in (typed, typed.limit(3)):
        assert sinks.replace_table(stored, folder).count() == stored.count()
    assert sinks.read_table(spark, folder).count() == 3


def test_a_repair_changes_only_what_late_trips_change(spark, tmp_path):
    far = (-73.95, 40.70)
    # Trip 4 is late and changes its window, trip 5 is late but out of the grid, trip 6 is late and alone in its window.
    rows = [trip(1, dropoff=10), trip(2, dropoff=15, drop=far), trip(3, dropoff=200), trip(4, dropoff=20, drop=far),
            trip(5, dropoff=205, drop=(0.0, 0.0)), trip(7, dropoff=300), trip(6, dropoff=40)]
    trips = trips_df(spark, rows)
    folder, correct = str(tmp_path / "published"), routes.top_routes_tumbling(trips)
    corrections.publish(routes.top_routes_tumbling(lateness.on_time(trips)), folder)
    first = corrections.repair_top_routes(trips, folder).collect()
    assert sorted((r.window_start.minute, r.n_trips) for r in first) == [(0, 1), (0, 2), (30, 1)]
    assert sorted(corrections.published(spark, folder).select(*correct.columns).collect()) == sorted(correct.collect())
    assert corrections.repair_top_routes(trips, folder).count() == 0
    assert sorted(corrections.published(spark, folder).select(*correct.columns).collect()) == sorted(correct.collect())


def test_best_cells_need_no_pairs(spark):
    plan = profit.profitable_cells_top_ten(trips_df(spark, [trip(1)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "_r_bucket" not in plan
