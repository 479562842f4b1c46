"""Entry points: one function per query, taking a session and the data folder.

Each reads the tables it needs from ``data_dir`` (Parquet, one file or folder
per table) and returns the result as a DataFrame.  Queries are lazy; the loads
and sinks write their tables first, below the shared checkpoint folder, and
return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestream.plans import (audit, congestion, fleet, forecast, idle, ingest, lateness, loads, profit, routes, tipmodel, tips,
                              triptable)
from ridestream.session import checkpoint_root, use_utc
from ridestream.sources import sinks
from ridestream.sources.tables import TRIP_FILES, TRIP_LINES, read_table, read_trips


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trips(spark, data_dir)


def grid_cells_300(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.grid_cells_300(_trips(spark, data_dir))


def grid_cells_600(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.grid_cells_600(_trips(spark, data_dir))


def trips_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.trips_in_grid(_trips(spark, data_dir))


def route_values_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_values_lenient(_trips(spark, data_dir))


def route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_keys(_trips(spark, data_dir))


def route_counts_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_counts_trailing(_trips(spark, data_dir))


def route_counts_top_ten_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_counts_top_ten_overall(_trips(spark, data_dir))


def route_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_counts_tumbling(_trips(spark, data_dir))


def top_routes_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_tumbling(_trips(spark, data_dir))


def top_routes_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_hopping(_trips(spark, data_dir))


def route_max_tip_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_max_tip_per_batch(_trips(spark, data_dir))


def cell_tip_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.cell_tip_record(_trips(spark, data_dir))


def route_tips_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_tips_running(_trips(spark, data_dir))


def route_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_heavy_hitters_approx(_trips(spark, data_dir))


def tips_per_taxi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tips_per_taxi_window(_trips(spark, data_dir))


def daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.daily_tips(_trips(spark, data_dir))


def top_driver_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.top_driver_per_window(_trips(spark, data_dir))


def top_driver_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.top_driver_per_day(_trips(spark, data_dir))


def best_driver_day_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.best_driver_day_overall(_trips(spark, data_dir))


def idle_gaps_next_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_gaps_next_trip(_trips(spark, data_dir))


def idle_gaps_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_gaps_all_pairs(_trips(spark, data_dir))


def idle_ms_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_ms_hopping(_trips(spark, data_dir))


def idle_sum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_sum_alerts(_trips(spark, data_dir))


def idle_mean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_mean_alerts(_trips(spark, data_dir))


def area_profit_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.area_profit_running(_trips(spark, data_dir))


def empty_taxi_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.empty_taxi_events(_trips(spark, data_dir))


def empty_taxis_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.empty_taxis_per_cell(_trips(spark, data_dir))


def area_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.area_profitability(_trips(spark, data_dir))


def profitable_cells_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.profitable_cells_top_ten(_trips(spark, data_dir))


def taxis_without_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.taxis_without_pickup(_trips(spark, data_dir))


def rising_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion.rising_chains(_trips(spark, data_dir))


def congested_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion.congested_areas(_trips(spark, data_dir))


def tip_regression_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.tip_regression_rolling(_trips(spark, data_dir))


def tip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.tip_forecast(_trips(spark, data_dir))


def weird_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.weird_tips(_trips(spark, data_dir))


def tip_regression_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.tip_regression_full(_trips(spark, data_dir))


def trips_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.trips_decode(read_table(spark, data_dir, TRIP_LINES))


def trips_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.trips_rejects(read_table(spark, data_dir, TRIP_LINES))


def trips_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.trips_csv_scan(read_table(spark, data_dir, TRIP_FILES))


def trips_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.trips_encode(_trips(spark, data_dir))


def late_trips_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_trips_dropped(_trips(spark, data_dir))


def late_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_trips_by_hour(_trips(spark, data_dir))


def text_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-driver lines written to the shared results folder and read back."""
    folder = f"{checkpoint_root(spark)}/results/best_driver_pairs"
    return loads.best_driver_lines(spark, _trips(spark, data_dir), folder)


def seven_questions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven questions over the typed and file feeds, one result folder each."""
    folder = f"{checkpoint_root(spark)}/results/seven_questions"
    files = read_table(spark, data_dir, TRIP_FILES)
    return loads.seven_questions(spark, _trips(spark, data_dir), files, folder)


def trip_folder_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of dropped CSV trip files into a new run of ``target``."""
    use_utc(spark)
    return loads.load_trip_folder(spark, source, target)


def trip_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of all three feeds, every trip once, as the new content of the shared trip table."""
    merged = triptable.merged_trips(_trips(spark, data_dir), read_table(spark, data_dir, TRIP_LINES),
                                    read_table(spark, data_dir, TRIP_FILES))
    return sinks.replace_table(merged, f"{checkpoint_root(spark)}/results/trip_table")


def trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty trips with their failed checks; usable and faulty trips go to a shared table each."""
    return audit.separate_trips(_trips(spark, data_dir), f"{checkpoint_root(spark)}/results/trip_audit").select("seq", "failed")


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_utilisation(_trips(spark, data_dir))


def idle_taxi_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.idle_taxi_dispatch(_trips(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips predicted for the later trips by a model of the earlier ones, which stays in the shared results folder."""
    return tipmodel.tip_model(_trips(spark, data_dir), f"{checkpoint_root(spark)}/results/tip_model")
