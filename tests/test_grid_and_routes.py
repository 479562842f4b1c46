from pyspark.sql import functions as F

from helpers import MIDTOWN, at, trip, trips_df
from ridestream.plans import routes, tips


def cells(spark, lon, lat):
    df = trips_df(spark, [trip(1, pick=(lon, lat), drop=(lon, lat))])
    r300 = routes.grid_cells_300(df).first()
    r600 = routes.grid_cells_600(df).first()
    return (r300.start_cell_x, r300.start_cell_y), (r600.start_cell_x, r600.start_cell_y)


def test_grid_examples(spark):
    assert cells(spark, -74.913585, 41.474937) == ((1, 1), (1, 1))
    assert cells(spark, -73.9855, 40.758) == ((156, 160), (311, 320))
    assert cells(spark, -73.7781, 40.6413) == ((190, 186), (380, 372))
    assert cells(spark, -73.12, 40.13) == ((300, 300), (600, 599))
    assert cells(spark, -73.11, 40.12) == ((302, 302), (603, 604))
    assert cells(spark, -74.914, 41.0) == ((0, 106), (0, 212))
    assert cells(spark, 0.0, 0.0) == ((12515, 9234), (25030, 18468))


def test_null_and_huge_coordinates_give_null_cells(spark):
    df = trips_df(spark, [trip(1, pick=(None, None)), trip(2, pick=(1e300, 1e300))])
    rows = {r.seq: r for r in routes.grid_cells_300(df).collect()}
    assert rows[1].start_cell_x is None and rows[1].start_cell_y is None
    assert rows[2].start_cell_x is None
    assert routes.trips_in_grid(df).count() == 0


def test_in_grid_edges(spark):
    df = trips_df(spark, [trip(1, pick=(-73.12, 40.13), drop=(-73.12, 40.13)),
                          trip(2, pick=(-73.11, 40.12), drop=MIDTOWN),
                          trip(3, pick=(0.0, 0.0), drop=MIDTOWN)])
    assert [r.seq for r in routes.trips_in_grid(df).collect()] == [1]


def test_lenient_half_bounds(spark):
    df = trips_df(spark, [trip(1, pick=(0.0, 0.0)), trip(2, drop=(0.0, 0.0)),
                          trip(3, tip=None), trip(4, drop=(0.0, 0.0), tip=None)])
    got = {r.seq: (r.passes, r.lenient_count, r.lenient_tip)
           for r in routes.route_values_lenient(df).collect()}
    assert got == {1: (True, 1, 1.0), 2: (False, 0, 0.0), 3: (True, 1, None), 4: (False, 0, 0.0)}


def test_route_key_labels(spark):
    # start (159, 157) and end (157, 161) from cell centres
    start = (-74.913585 + 158.5 * 0.005986, 41.474937 - 156.5 * 0.004491556)
    end = (-74.913585 + 156.5 * 0.005986, 41.474937 - 160.5 * 0.004491556)
    row = routes.route_keys(trips_df(spark, [trip(1, pick=start, drop=end)])).first()
    assert row.key_underscore == "159_157_157_161"
    assert row.key_concat == "157.0159.0161.0157.0"


def test_trailing_and_tumbling_counts(spark):
    df = trips_df(spark, [trip(1, pickup=-5, dropoff=0), trip(2, pickup=5, dropoff=10),
                          trip(3, pickup=25, dropoff=30), trip(4, pickup=25, dropoff=30)])
    got = {r.seq: r.n_trips for r in routes.route_counts_trailing(df).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3}
    tumbling = sorted(r.n_trips for r in routes.route_counts_tumbling(df).collect())
    assert tumbling == [2, 2]


def test_ties_rank_smaller_route_first(spark):
    rows = []
    for i in range(11):
        lon = -74.913585 + (100.5 + i) * 0.005986
        rows.append(trip(i + 1, pick=(lon, 40.758), drop=(lon, 40.758)))
    top = routes.top_routes_tumbling(trips_df(spark, rows)).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.start_cell_x for r in top] == list(range(101, 111))


def test_equal_tips_go_to_smaller_medallion(spark):
    df = trips_df(spark, [trip(1, medallion="B", tip=3.0), trip(2, medallion="A", tip=3.0)])
    best = tips.top_driver_per_window(df).first()
    assert (best.medallion, best.tips) == ("A", 3.0)


def test_tips_sum_exactly_and_null_tips_give_zero(spark):
    df = trips_df(spark, [trip(1, tip=0.1), trip(2, tip=0.2), trip(3, medallion="N", tip=None)])
    got = {r.medallion: r.tips for r in tips.tips_per_taxi_window(df).collect()}
    assert got == {"M1": 0.3, "N": 0.0}


def test_running_route_tips_and_cell_record(spark):
    df = trips_df(spark, [trip(1, dropoff=10, tip=1.0), trip(2, dropoff=100, tip=None),
                          trip(3, dropoff=200, tip=0.5), trip(4, dropoff=5000, tip=2.0)])
    total = {r.seq: r.total_tips for r in routes.route_tips_running(df).collect()}
    assert total == {1: 1.0, 2: 1.0, 3: 1.5, 4: 3.5}
    best = {r.seq: r.max_tip for r in routes.cell_tip_record(df).collect()}
    assert best == {1: 1.0, 2: 1.0, 3: 1.0, 4: 2.0}


def test_hopping_windows_cover_six_slides(spark):
    df = trips_df(spark, [trip(1, pickup=0, dropoff=12)])
    wins = routes.top_routes_hopping(df).select(F.col("window_start")).collect()
    assert sorted(w.window_start for w in wins) == [at(m).replace(tzinfo=None)
                                                     for m in (-15, -10, -5, 0, 5, 10)]
