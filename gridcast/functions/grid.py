"""Column expressions that place values on the grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.specs import DEFAULT_GRID, GridSpec


def wrap_longitude(lon360: Column) -> Column:
    """Degrees east in 0..360 to -180..180: values above 180 lose 360 (180 stays, 360 becomes 0)."""
    return F.when(lon360 > 180, lon360 - 360).otherwise(lon360)


def in_region(lat: Column, lon: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    """True inside the grid's bounding box (inclusive edges)."""
    return lat.between(grid.lat_min, grid.lat_max) & lon.between(grid.lon_min, grid.lon_max)


def on_grid(lat: Column, lon: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    """True for points that are grid nodes: inside the box and on a whole step in both axes."""
    r = (lat - grid.lat_min) / grid.lat_step
    c = (lon - grid.lon_min) / grid.lon_step
    return in_region(lat, lon, grid) & (r == F.floor(r)) & (c == F.floor(c))


def grid_row(lat: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    return F.round((lat - grid.lat_min) / grid.lat_step).cast("int")


def grid_col(lon: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    return F.round((lon - grid.lon_min) / grid.lon_step).cast("int")


def grid_index(lat: Column, lon: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    """Row-major element index of a grid node: row * n_lon + col."""
    return grid_row(lat, grid) * grid.n_lon + grid_col(lon, grid)


def index_lat(idx: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    return (F.floor(idx / grid.n_lon) * grid.lat_step + grid.lat_min).cast("double")


def index_lon(idx: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    return (F.pmod(idx, F.lit(grid.n_lon)) * grid.lon_step + grid.lon_min).cast("double")


def grid_cells(spark, grid: GridSpec = DEFAULT_GRID):
    """The grid as a table of (idx, lat, lon): one row per node, row-major.

    Its size is fixed by the grid (5,475 rows by default), so joins may broadcast it.
    """
    idx = F.col("id").cast("int")
    return spark.range(grid.n_cells).select(
        idx.alias("idx"), index_lat(idx, grid).alias("lat"), index_lon(idx, grid).alias("lon")
    )
