"""Clean gridded observations and the ingestion checks around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.grid import in_region
from gridcast.functions.time import add_minutes
from gridcast.sources.observations import classify_lines, file_day
from gridcast.specs import DEFAULT_GRID, DRIVER_COLUMNS, GridSpec


def region_rows(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Parsed rows inside the grid's box, with ``lat`` taken from ``mlat``."""
    return parsed.where(in_region(F.col("mlat"), F.col("lon"), grid)).withColumn("lat", F.col("mlat"))


def obs_cells(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One value per (ts, lat, lon) inside the region: the largest non-null value of its lines.

    Every line counts at its own time, whichever file holds it, so late lines, exact
    repeats and conflicting repeats resolve alike, independent of line order.  The
    aggregation combines map-side, so repeated lines never cross the shuffle twice.
    """
    return (
        region_rows(parsed, grid)
        .groupBy("ts", "lat", "lon")
        .agg(F.max("value").alias("value"))
    )


def conflicting_observations(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cells and times whose lines hold two or more different non-null values."""
    g = region_rows(parsed, grid).groupBy("ts", "lat", "lon").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return g.where(F.col("n_values") >= 2)


def late_observations(parsed: DataFrame) -> DataFrame:
    """Usable lines stored in another day's file; ``days_late`` > 0 when they arrived after."""
    d = parsed.withColumn("file_day", file_day(F.col("file_name")))
    return d.where(F.to_date("ts") != F.col("file_day")).select(
        "file_name",
        "line_no",
        "file_day",
        "ts",
        F.datediff(F.col("file_day"), F.to_date("ts")).cast("int").alias("days_late"),
    )


def observation_file_health(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per file: lines, usable and bad lines, out-of-region, late, repeated and conflicting."""
    c = classify_lines(lines).withColumn("_usable", F.col("reason").isNull())
    c = c.withColumn("_fday", file_day(F.col("file_name")))
    inside = F.col("_usable") & in_region(F.col("mlat"), F.col("lon"), grid)
    per_file = c.groupBy("file_name").agg(
        F.first("_fday").alias("file_day"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("_usable")).alias("n_usable"),
        F.count_if(~F.col("_usable")).alias("n_bad"),
        F.count_if(F.col("_usable") & ~in_region(F.col("mlat"), F.col("lon"), grid)).alias("n_outside"),
        F.count_if(F.col("_usable") & (F.to_date("ts") != F.col("_fday"))).alias("n_late"),
    )
    usable = c.where("_usable")
    repeats = (
        usable.groupBy("file_name", "ts", "mlat", "mlon", "value", "dlat", "dlon")
        .agg(F.count("*").alias("_c"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_c") - 1).alias("n_repeats"))
    )
    conflicts = (
        c.where(inside)
        .groupBy("file_name", "ts", "mlat", "lon")
        .agg(F.count_distinct("value").alias("_nv"))
        .groupBy("file_name")
        .agg(F.count_if(F.col("_nv") >= 2).alias("n_conflicts"))
    )
    out = per_file.join(repeats, "file_name", "left").join(conflicts, "file_name", "left")
    return out.select(
        "file_name",
        "file_day",
        "n_lines",
        "n_usable",
        "n_bad",
        "n_outside",
        "n_late",
        F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
        F.coalesce("n_conflicts", F.lit(0)).cast("long").alias("n_conflicts"),
    )


def archive_updates(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per file and day, what the file changes in an archive that takes files in name order.

    ``n_lines`` are the file's usable lines of that day, ``n_new`` its cells that no earlier
    file had, ``n_changed`` those whose archived value it raises or fills, and ``n_cells`` the
    day's cells afterwards.  A cell's window holds one row per file that reports it."""
    per_file = region_rows(parsed, grid).groupBy("file_name", "ts", "lat", "lon").agg(F.count("*").alias("_lines"), F.max("value").alias("value"))
    files = Window.partitionBy("ts", "lat", "lon").orderBy("file_name")
    before = F.max("value").over(files.rowsBetween(Window.unboundedPreceding, -1))
    steps = per_file.withColumn("_before", before).withColumn("_new", F.row_number().over(files) == 1)
    changed = ~F.col("_new") & F.col("value").isNotNull() & (F.col("_before").isNull() | (F.col("value") > F.col("_before")))
    days = steps.withColumn("_changed", changed).groupBy("file_name", F.to_date("ts").alias("day")).agg(
        F.sum("_lines").alias("n_lines"), F.count_if("_new").alias("n_new"), F.count_if("_changed").alias("n_changed")
    )
    so_far = Window.partitionBy("day").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_cells", F.sum("n_new").over(so_far))


def driver_response(cells: DataFrame, drivers: DataFrame, max_lag_hours: int = 24, cols: Sequence[str] = DRIVER_COLUMNS) -> DataFrame:
    """Correlation of each driver with the maps' departure from their usual level, by lag.

    A cell's usual value is its mean at that time of day; the departure at a time is the mean
    relative deviation of the cells present.  One row per driver and lag in hours: corr (null
    when either side is constant) and n, the times that have both."""
    seen = cells.where("value > 0").withColumn("_minute", F.hour("ts") * 60 + F.minute("ts"))
    usual = seen.groupBy("lat", "lon", "_minute").agg(F.avg("value").alias("_usual"))
    departures = seen.join(usual, ["lat", "lon", "_minute"]).groupBy("ts").agg(F.avg(F.col("value") / F.col("_usual") - 1).alias("_y"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))).alias("lag_hours")
    earlier = departures.select("_y", "ts", lags).withColumn("ts", add_minutes(F.col("ts"), F.col("lag_hours") * -60))
    both = earlier.join(drivers, "ts")

    def response(c: str):
        x, y = F.col(c), F.when(F.col(c).isNotNull(), F.col("_y"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(F.lit(c).alias("driver"), F.when(varies, corr).alias("corr"), F.count(x).alias("n"))

    found = both.groupBy("lag_hours").agg(F.array(*[response(c) for c in cols]).alias("_r")).select("lag_hours", F.inline("_r"))
    names = F.explode(F.array(*[F.lit(c) for c in cols])).alias("driver")
    wanted = cells.sparkSession.range(max_lag_hours + 1).select(F.col("id").cast("int").alias("lag_hours"), names)
    return wanted.join(found, ["driver", "lag_hours"], "left").select("driver", "lag_hours", "corr", F.coalesce("n", F.lit(0)).alias("n"))
