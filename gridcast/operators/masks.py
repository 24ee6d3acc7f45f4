"""Coverage, coverage masks and loss-weight grids: one number per grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.grid import grid_cells, in_region, on_grid
from gridcast.specs import DEFAULT_GRID, DEFAULT_LAT_WEIGHT_RULES, GridSpec


def cell_coverage(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per grid cell, the number of times with a non-null clean value, and that count as a
    percentage of the best-covered cell's.  Cells never observed are absent."""
    n = (
        cells.where(F.col("value").isNotNull() & on_grid(F.col("lat"), F.col("lon"), grid))
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("n_obs"))
    )
    return coverage_shares(n)


def coverage_shares(counts: DataFrame) -> DataFrame:
    """Counts (lat, lon, n_obs) with each as a percentage of the largest."""
    best = counts.agg(F.max("n_obs")).scalar()
    return counts.select("lat", "lon", "n_obs", (F.col("n_obs") * 100.0 / best).alias("pct"))


def approx_cell_coverage(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID, rsd: float = 0.005) -> DataFrame:
    """:func:`cell_coverage` from raw parsed lines without deduplicating them first.

    A fixed-size HyperLogLog sketch of distinct times per cell is merged map-side, so the
    shuffle carries one sketch per cell and task instead of every clean cell.  With the
    default relative standard deviation of 0.5% the counts stay well within 2% + 1.
    """
    rows = parsed.where(
        F.col("value").isNotNull()
        & in_region(F.col("mlat"), F.col("lon"), grid)
        & on_grid(F.col("mlat"), F.col("lon"), grid)
    )
    n = rows.groupBy(F.col("mlat").alias("lat"), "lon").agg(
        F.approx_count_distinct("ts", rsd).cast("long").alias("n_obs")
    )
    best = n.agg(F.max("n_obs")).scalar()
    return n.select("lat", "lon", "n_obs", (F.col("n_obs") * 100.0 / best).alias("pct"))


def coverage_mask(coverage: DataFrame, cutoff: float = 80.0, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """1.0 on every grid cell whose coverage is at least `cutoff` percent, else 0.0.

    Keyed by coordinates, so the mask cannot be applied transposed.  The output has one
    row per grid cell: a size fixed by the grid, safe to broadcast.
    """
    spark = coverage.sparkSession
    g = grid_cells(spark, grid).select("lat", "lon")
    j = g.join(coverage.select("lat", "lon", "pct"), ["lat", "lon"], "left")
    return j.select(
        "lat", "lon", F.when(F.col("pct") >= cutoff, F.lit(1.0)).otherwise(F.lit(0.0)).alias("mask")
    )


def region_weights(
    spark: SparkSession,
    lat_rules: Sequence[tuple[float, float, float]] = DEFAULT_LAT_WEIGHT_RULES,
    lon_rules: Sequence[tuple[float, float, float]] = (),
    grid: GridSpec = DEFAULT_GRID,
    template: DataFrame | None = None,
) -> DataFrame:
    """Loss weight per grid cell: 1.0, overwritten in order by each latitude rule and then
    each longitude rule whose inclusive range holds the cell; the last match wins.

    `template`, if given, is a table of (lat, lon) cells; the weights are placed on the
    union of the grid and those cells that are grid nodes (the grid always comes whole).
    """
    cells = grid_cells(spark, grid).select("lat", "lon")
    if template is not None:
        extra = template.select("lat", "lon").where(on_grid(F.col("lat"), F.col("lon"), grid))
        cells = cells.unionByName(extra).distinct()
    w = F.lit(1.0)
    for lo, hi, val in lat_rules:
        w = F.when(F.col("lat").between(lo, hi), F.lit(float(val))).otherwise(w)
    for lo, hi, val in lon_rules:
        w = F.when(F.col("lon").between(lo, hi), F.lit(float(val))).otherwise(w)
    return cells.select("lat", "lon", w.alias("weight"))


def apply_mask(df: DataFrame, mask: DataFrame, mode: str = "drop", value: str = "value") -> DataFrame:
    """Apply a 0/1 mask keyed by (lat, lon): 'drop' removes mask-0 cells, 'null' nulls their
    `value`, 'multiply' multiplies `value` by the mask.  The mask is grid-sized: broadcast."""
    m = F.broadcast(mask.select("lat", "lon", F.col("mask").alias("_mask")))
    if mode == "drop":
        return df.join(m, ["lat", "lon"]).where(F.col("_mask") != 0).drop("_mask")
    j = df.join(m, ["lat", "lon"], "left")
    if mode == "null":
        return j.withColumn(value, F.when(F.col("_mask") != 0, F.col(value))).drop("_mask")
    if mode == "multiply":
        return j.withColumn(value, F.col(value) * F.coalesce(F.col("_mask"), F.lit(0.0))).drop("_mask")
    raise ValueError("mode must be 'drop', 'null' or 'multiply'")
