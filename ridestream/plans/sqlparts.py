"""Shared fragments of the reference SQL (DuckDB dialect) that tests run the queries against.

The SQL restates each question declaratively over the raw tables, registered
as views under their own names.  Casts truncate explicitly because DuckDB
rounds when it casts a double to an int, and literals carry ``e0`` so that
they are doubles, as in the Spark code.
"""

from __future__ import annotations


def cells_sql(size: int) -> str:
    """The four cell columns of a grid, as DuckDB expressions."""
    dx, dy = {300: ("0.005986e0", "0.004491556e0"), 600: ("0.002993e0", "0.002245778e0")}[size]

    def x(lon: str) -> str:
        return f"TRY_CAST(trunc(({lon} - -74.913585e0) / {dx} + 1e0) AS INTEGER)"

    def y(lat: str) -> str:
        return f"TRY_CAST(trunc((41.474937e0 - {lat}) / {dy} + 1e0) AS INTEGER)"

    return (f"{x('pickup_longitude')} AS start_cell_x, {y('pickup_latitude')} AS start_cell_y, "
            f"{x('dropoff_longitude')} AS ending_cell_x, {y('dropoff_latitude')} AS ending_cell_y")


def inside_sql(size: int) -> str:
    return " AND ".join(f"{c} BETWEEN 1 AND {size}" for c in
                        ("start_cell_x", "start_cell_y", "ending_cell_x", "ending_cell_y"))


def window_start_sql(t: str, width_us: int) -> str:
    return f"make_timestamp(floor(epoch_us({t}) / {width_us})::BIGINT * {width_us})"


def window_end_sql(t: str, width_us: int) -> str:
    return f"make_timestamp((floor(epoch_us({t}) / {width_us})::BIGINT + 1) * {width_us})"


CELLS_300 = cells_sql(300)
CELLS_600 = cells_sql(600)
IN_300 = inside_sql(300)
IN_600 = inside_sql(600)

# Trips with event time t and 300-grid cells, kept inside the grid.
TRIPS_300_IN_GRID = f"""
SELECT *, dropoff_datetime AS t FROM (SELECT *, {CELLS_300} FROM taxi_trips)
WHERE {IN_300} AND dropoff_datetime IS NOT NULL"""

# Trips with event time t and 600-grid cells, kept inside the grid.
TRIPS_600_IN_GRID = f"""
SELECT *, dropoff_datetime AS t FROM (SELECT *, {CELLS_600} FROM taxi_trips)
WHERE {IN_600} AND dropoff_datetime IS NOT NULL"""
