"""Preparation jobs: raw daily text to clean cells, frames, catalogs and masks.

Every function takes the session and the folder holding the tables and returns the
result as a lazy DataFrame.  Passing ``out`` writes it as well, partitioned as the
stored layout requires; writes replace only the partitions they hold, so reruns never
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import cells as cells_ops
from gridcast.operators import frames as frame_ops
from gridcast.operators import masks as mask_ops
from gridcast.operators import reports, stencils
from gridcast.operators.samples import sample_origins
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.session import materialize, work_dir
from gridcast.sources import artifacts
from gridcast.sources.cells import merge_cells, stored_cells
from gridcast.sources.observations import quarantine_bad_lines as _quarantine
from gridcast.sources.observations import write_quarantine
from gridcast.sources.tables import stored
from gridcast.specs import DEFAULT_SAMPLES


@job
def parse_observations(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of every usable raw line; unusable lines go to `quarantine`."""
    write_quarantine(inputs.lines(spark, folder), quarantine or work_dir(spark, "quarantine"))
    return inputs.parsed(spark, folder)


@job
def quarantine_bad_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every unusable raw line with the reason it was set aside, stored at `out`."""
    path, bad = out or work_dir(spark, "quarantine"), _quarantine(inputs.lines(spark, folder))
    write_quarantine(inputs.lines(spark, folder), path)
    return spark.read.schema(bad.schema).parquet(path).select(bad.columns)


@job
def obs_cells(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean cells: one value per time and grid cell, repeats and late lines resolved.

    They are merged by key into the table at `out`, stored by day; returns all that it then holds."""
    path = out or work_dir(spark, "cells")
    merge_cells(inputs.clean_cells(spark, folder), path)
    return stored_cells(spark, path)


@job
def observation_file_health(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion report per daily file."""
    return cells_ops.observation_file_health(inputs.lines(spark, folder))


@job
def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines stored in another day's file."""
    return cells_ops.late_observations(inputs.parsed(spark, folder))


@job
def conflicting_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and times whose repeated lines disagree."""
    return cells_ops.conflicting_observations(inputs.parsed(spark, folder))


@job
def obs_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One full grid map per observed time, unobserved cells null."""
    return frame_ops.obs_frames(inputs.clean_cells(spark, folder))


@job
def latitude_profiles(spark: SparkSession, folder: str, lats=None, times=None, lon_range=None) -> DataFrame:
    """Observed values along latitudes from west to east, by default all of every observed map."""
    return reports.latitude_profiles(inputs.frames_observed(spark, folder), lats, times, lon_range)


@job
def frame_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every slot of the observed span with its presence flag and cell count, stored by day at `out`."""
    return stored(inputs.catalog(spark, folder), out or work_dir(spark, "catalog"), ["day"])


@job
def prepare_frames(spark: SparkSession, folder: str, out: str | None = None,
                   cells_out: str | None = None, catalog_out: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """The whole preparation: raw text to a gap-free 5-minute frame series.

    Clean cells are merged into the table at `cells_out` first, and all else then covers
    every cell stored there: a file with late lines of an earlier day completes that day.
    `out` and `catalog_out` get frames and catalog by day and need `cells_out`, as days
    are replaced whole; `quarantine` keeps the rejected lines.  Whatever has no path goes to a
    fresh folder.  Returns the stored frames, to be read before the next run replaces them.
    """
    if (out or catalog_out) and not cells_out:
        raise ValueError("frames and catalog are written from stored cells: give cells_out")
    root = work_dir(spark, "prepared")
    write_quarantine(inputs.lines(spark, folder), quarantine or f"{root}/quarantine")
    cells = obs_cells(spark, folder, cells_out or f"{root}/cells")
    cat = stored(frame_ops.frame_catalog(cells), catalog_out or f"{root}/catalog", ["day"])
    frames = frame_ops.prepare_frames(cells, catalog=cat)
    return stored(frames.withColumn("day", F.to_date("ts")), out or f"{root}/frames", ["day"]).drop("day")


@job
def missing_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the observed frame series as runs of missing slots."""
    return frame_ops.missing_frames(inputs.catalog(spark, folder))


@job
def frame_gap_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where gap filling took each missing frame from, and how far away that lies."""
    return frame_ops.frame_gap_fill_audit(materialize(inputs.catalog(spark, folder)))


@job
def movie_frames(spark: SparkSession, folder: str, times=None, size: int = 7) -> DataFrame:
    """Smoothed observed maps for a movie, highest latitude first, numbered in time order,
    with one colour scale taken from the maps before smoothing.  `times` picks maps."""
    frames = frame_ops.cells_to_frames(inputs.clean_cells(spark, folder), fill=-1.0).select("ts", "values")
    if times is not None:
        frames = frame_ops.at_times(frames, times)
    scale = materialize(frame_ops.value_range(frames))
    smooth = frame_ops.reorient_frames(stencils.median_filter(frames, size), flip_rows=True)
    # the times are the small side, which Spark can't tell from the size of the raw text
    numbers = frame_ops.numbered_frames(frames.select("ts")).hint("shuffle_hash")
    return smooth.join(numbers, "ts").select(
        "frame_no", "ts", "values", scale.select("min_value").scalar().alias("scale_min"), scale.select("max_value").scalar().alias("scale_max")
    )


@job
def history_feature_maps(spark: SparkSession, folder: str, filters=None) -> DataFrame:
    """Feature maps of each sample origin: its recent frames under one kernel per layer."""
    closeness = DEFAULT_SAMPLES.closeness
    origins = sample_origins(inputs.observed_bounds(spark, folder))
    return stencils.history_feature_maps(inputs.frames(spark, folder), origins, closeness, filters or stencils.default_filters(closeness.length))


@job
def driver_response(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each solar-wind driver with the maps' later departure from their usual level."""
    return cells_ops.driver_response(inputs.clean_cells(spark, folder), inputs.drivers(spark, folder))


@job
def archive_updates(spark: SparkSession, folder: str, cells_out: str | None = None, frames_out: str | None = None) -> DataFrame:
    """What each daily file, taken in the order of names, changes in the archive of clean cells.

    The archive's cells and prepared frames are stored by day, under a fresh folder of the
    session's checkpoint folder unless paths are given; files that come later merge in."""
    root = work_dir(spark, "archive")
    prepare_frames(spark, folder, out=frames_out or f"{root}/frames", cells_out=cells_out or f"{root}/cells")
    return cells_ops.archive_updates(inputs.parsed(spark, folder))


@job
def missing_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Per observed time, the grid latitudes and longitudes without any value."""
    return frame_ops.missing_axes(inputs.frames_observed(spark, folder))


@job
def display_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared frames with latitude rows reversed (highest latitude first), the order
    in which maps are drawn top to bottom; ``n_rows`` and ``n_cols`` give the shape."""
    return frame_ops.reorient_frames(inputs.frames(spark, folder).select("ts", "values"), flip_rows=True)


@job
def select_snapshots(spark: SparkSession, folder: str, start=None, end=None, every_hours: int = 1, times=None) -> DataFrame:
    """Prepared frames every `every_hours` hours between start and end (default: the
    first and last prepared frame), or at the listed `times`."""
    frames = inputs.frames(spark, folder)
    if times is not None:
        return frame_ops.at_times(frames, times).select("ts", "values")
    if start is None or end is None:
        # The frame span comes from the slot-to-source table (one row per slot), not from
        # the frames themselves.
        src = frame_ops.fill_sources(inputs.catalog(spark, folder)).where(F.col("source_ts").isNotNull())
        b = src.agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
        start = b.select("a").scalar() if start is None else start
        end = b.select("b").scalar() if end is None else end
    return frame_ops.select_snapshots(frames, start, end, every_hours)


@job
def scan_time_range(spark: SparkSession, folder: str, start=None, end=None, pad_days: int = 10) -> DataFrame:
    """Prepared frames in [start - pad, end + pad] (default range: the observed span)."""
    frames = inputs.frames(spark, folder)
    if start is None or end is None:
        b = inputs.observed_bounds(spark, folder)
        start = b.select("start").scalar() if start is None else start
        end = b.select("end").scalar() if end is None else end
    return frame_ops.scan_time_range(frames, start, end, pad_days)


@job
def value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Frame count and the range of valid values over the prepared frames."""
    return frame_ops.value_range(inputs.frames(spark, folder))


@job
def median_filter(spark: SparkSession, folder: str, size: int = 7) -> DataFrame:
    """7 x 7 median-filtered prepared frames."""
    return stencils.median_filter(inputs.frames(spark, folder), size)


@job
def convolve_grid(spark: SparkSession, folder: str, size: int = 5, weights=None, bias: float = 0.0) -> DataFrame:
    """Prepared frames under a square neighbourhood kernel."""
    return stencils.convolve_grid(inputs.frames(spark, folder), size, weights, bias)


@job
def cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each grid cell is observed, relative to the best-covered cell."""
    return inputs.coverage(spark, folder)


@job
def approx_cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based coverage for long periods."""
    return mask_ops.approx_cell_coverage(inputs.parsed(spark, folder))


@job
def coverage_mask(spark: SparkSession, folder: str, cutoff: float = 80.0, out: str | None = None,
                  run_name: str = "coverage") -> DataFrame:
    """The 0/1 well-observed mask over the full grid, stored under `out` as a run artifact."""
    root = out or work_dir(spark, "mask")
    artifacts.save_artifact(inputs.mask(spark, folder, cutoff), root, run_name, "mask")
    return artifacts.load_artifact(spark, root, run_name, "mask")


@job
def region_weights(spark: SparkSession, folder: str, lat_rules=None, lon_rules=(),
                   out: str | None = None, run_name: str = "weights") -> DataFrame:
    """The loss-weight grid, placed over the grid and the observed grid cells; stored under `out`
    as a run artifact."""
    from gridcast.specs import DEFAULT_LAT_WEIGHT_RULES

    rules = DEFAULT_LAT_WEIGHT_RULES if lat_rules is None else lat_rules
    template = inputs.clean_cells(spark, folder).select("lat", "lon").distinct()
    w = mask_ops.region_weights(spark, rules, lon_rules, template=template)
    root = out or work_dir(spark, "weights")
    artifacts.save_artifact(w, root, run_name, "weights")
    return artifacts.load_artifact(spark, root, run_name, "weights")
