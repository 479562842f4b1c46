"""Plan shape: no cartesian products, no row-at-a-time Python, scans read only needed columns."""

import os

import pytest

from ridestream import jobs
from ridestream.plans import tips

BATCH_JOBS = [
    "grid_cells_300", "trips_in_grid", "route_counts_trailing", "route_counts_top_ten_overall",
    "top_routes_tumbling", "top_routes_hopping", "route_max_tip_per_batch", "cell_tip_record",
    "route_tips_running", "tips_per_taxi_window", "top_driver_per_window", "best_driver_day_overall",
    "idle_gaps_next_trip", "idle_gaps_all_pairs", "idle_sum_alerts", "idle_mean_alerts",
    "area_profit_running", "area_profitability", "profitable_cells_top_ten", "taxis_without_pickup",
    "congested_areas", "tip_regression_rolling", "tip_forecast", "trips_decode", "trips_encode",
    "late_trips_dropped",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_of(getattr(jobs, name)(spark, data))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_of(jobs.top_routes_tumbling(spark, data))
    assert "tip_amount" not in plan and "hack_license" not in plan
    assert "PushedFilters: [IsNotNull(dropoff_datetime)]" in plan


def test_a_huge_tip_stays_in_the_sum(spark):
    """A made-up corrupt amount of more cents than a long holds."""
    trips = spark.sql("""SELECT * FROM VALUES ('a', 1e17D), ('a', 1.25D), ('b', 2.5D), ('b', NULL) AS v(medallion, tip_amount)
                         CROSS JOIN (SELECT TIMESTAMP '2015-01-05 10:00:00' AS dropoff_datetime)""")
    assert {r.medallion: r.tips for r in tips.daily_tips(trips).collect()} == {"a": 1e17, "b": 2.5}
