"""Map coordinates to cells of the square grid laid over New York.

Cell (1, 1) has its north-west corner at the grid origin; x grows eastwards
and y southwards.  The 300 x 300 grid has cells of 0.005986 degrees of
longitude by 0.004491556 degrees of latitude; the 600 x 600 grid halves both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid origin (north-west corner of cell 1, 1) in degrees.
ORIGIN_LONGITUDE = -74.913585
ORIGIN_LATITUDE = 41.474937


@dataclass(frozen=True)
class Grid:
    """A square grid of ``size`` x ``size`` cells with the given cell extent."""

    size: int
    cell_longitude: float
    cell_latitude: float

    def cell_x(self, longitude: Column) -> Column:
        """Column index; truncated toward zero, null when null or not an int."""
        raw = (longitude - ORIGIN_LONGITUDE) / self.cell_longitude + 1.0
        return raw.try_cast("int")

    def cell_y(self, latitude: Column) -> Column:
        """Row index; truncated toward zero, null when null or not an int."""
        raw = (ORIGIN_LATITUDE - latitude) / self.cell_latitude + 1.0
        return raw.try_cast("int")

    def centre(self) -> tuple[float, float]:
        """Longitude and latitude of the middle of the grid."""
        return (ORIGIN_LONGITUDE + self.size / 2 * self.cell_longitude, ORIGIN_LATITUDE - self.size / 2 * self.cell_latitude)

    def inside(self, *cells: Column) -> Column:
        """True when every index lies in 1..size; null indices are outside."""
        cond = F.lit(True)
        for c in cells:
            cond = cond & F.coalesce(c.between(1, self.size), F.lit(False))
        return cond


# Cell extents of the two grids, in degrees (longitude, latitude).
GRID_300 = Grid(300, 0.005986, 0.004491556)
GRID_600 = Grid(600, 0.002993, 0.002245778)

CELL_COLUMNS = ["start_cell_x", "start_cell_y", "ending_cell_x", "ending_cell_y"]
ROUTE = CELL_COLUMNS


def with_cells(df: DataFrame, grid: Grid = GRID_300) -> DataFrame:
    """Add the pickup (start) and drop-off (ending) cells of ``grid``."""
    return df.select(
        "*",
        grid.cell_x(F.col("pickup_longitude")).alias("start_cell_x"),
        grid.cell_y(F.col("pickup_latitude")).alias("start_cell_y"),
        grid.cell_x(F.col("dropoff_longitude")).alias("ending_cell_x"),
        grid.cell_y(F.col("dropoff_latitude")).alias("ending_cell_y"),
    )


def in_grid(df: DataFrame, grid: Grid = GRID_300) -> DataFrame:
    """Keep trips whose four cell indices all lie inside the grid."""
    return df.where(grid.inside(*[F.col(c) for c in CELL_COLUMNS]))


def half_bounds(size: int = 300) -> Column:
    """The lenient half-bounds test: start >= 1 and end <= size only.

    A pickup at (0, 0) maps far east and south and passes; a drop-off there
    fails.  The other four bounds are not tested.
    """
    return ((F.col("start_cell_x") >= 1) & (F.col("start_cell_y") >= 1)
            & (F.col("ending_cell_x") <= size) & (F.col("ending_cell_y") <= size))


def route_key_underscore() -> Column:
    """Route label ``sx_sy_ex_ey`` of decimal ints."""
    return F.concat_ws("_", *[F.col(c).cast("string") for c in CELL_COLUMNS])


def route_key_concat() -> Column:
    """Route label of sy, sx, ey, ex printed as doubles with no separator."""
    order = ["start_cell_y", "start_cell_x", "ending_cell_y", "ending_cell_x"]
    return F.concat(*[F.format_string("%d.0", F.col(c)) for c in order])
