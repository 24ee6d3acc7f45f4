"""Verification jobs: forecasts against truth and the previous-day baseline.

The flagship is :func:`error_by_lead`: per run and lead, the median relative error over
well-observed cells inside the run's latitude bands.  Everything else slices the same
aligned rows by cell, frame, time of day, latitude band or storm activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import activity as act_ops
from gridcast.operators import frames as frame_ops
from gridcast.operators import masks as mask_ops
from gridcast.operators import runs as run_ops
from gridcast.operators import verify as v
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.sources.forecasts import merge_forecasts, stored_forecasts
from gridcast.session import materialize, work_dir
from gridcast.sinks import write_error_stats
from gridcast.sources.tables import write_partitioned


@job
def ingest_forecasts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The deduplicated forecast table: the raw rows merged by key into the table at `out`, which
    is stored by run and day.  Returns all that it then holds."""
    path = out or work_dir(spark, "forecasts")
    merge_forecasts(inputs.raw_forecasts(spark, folder), path)
    return stored_forecasts(spark, path)


@job
def validate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness and consistency of stored forecasts per run and origin."""
    return run_ops.validate_forecasts(inputs.raw_forecasts(spark, folder))


@job
def snap_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast values snapped to the missing sentinel or zero."""
    return v.snap_forecasts(inputs.fused_forecasts(spark, folder))


@job
def available_forecasts(spark: SparkSession, folder: str, run_name: str | None = None, start=None, end=None) -> DataFrame:
    """Valid times with stored forecasts (all runs and times by default)."""
    return v.available_forecasts(inputs.fused_forecasts(spark, folder), run_name, start, end)


@job
def align_forecast_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cells beside their observed truth with both errors."""
    return inputs.aligned(spark, folder)


@job
def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The previous-day observation scored as a forecast at each run's valid times."""
    return inputs.baseline(spark, folder)


@job
def compare_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Model, truth and baseline per forecast cell over the gap-filled series."""
    return v.compare_forecasts(inputs.fused_forecasts(spark, folder), inputs.clean_cells(spark, folder), inputs.slot_sources(spark, folder))


@job
def branch_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Branch maps beside the fused forecast and the truth."""
    return v.branch_outputs(inputs.forecasts(spark, folder), inputs.clean_cells(spark, folder))


@job
def error_by_lead(spark: SparkSession, folder: str, stat: str = "median", out: str | None = None) -> DataFrame:
    """Flagship statistics per run and lead, saved under `out` as one CSV with header per run."""
    res = materialize(v.error_by_lead(inputs.aligned(spark, folder), inputs.mask(spark, folder), inputs.bounds(spark, folder), stat))
    write_error_stats(res, out or work_dir(spark, "error-by-lead"))
    return res


@job
def baseline_error_by_lead(spark: SparkSession, folder: str, stat: str = "median", out: str | None = None) -> DataFrame:
    """The flagship statistics for the persistence baseline on each run's cells and times."""
    rows = inputs.baseline_kept_rows(spark, folder)
    res = materialize(v.lead_stats(rows, ["run_name", "pred_minute"], stat))
    write_error_stats(res, out or work_dir(spark, "baseline-error-by-lead"))
    return res


@job
def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of relative error in 99 bins on [0, 1] per run."""
    return v.histogram_shares(inputs.kept_rows(spark, folder, banded=False), ["run_name"], "rel_err", 99, "edge")


@job
def error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of relative and absolute error per run."""
    return v.error_quantiles(inputs.kept_rows(spark, folder, banded=False))


@job
def error_quantiles_approx(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Approximate percentiles of relative error per run and lead, from sketches by day.

    The sketches are stored under `out` (by default a fresh folder of the session's
    checkpoint folder), where `stored_error_quantiles` answers for any period."""
    out = out or work_dir(spark, "error-sketches")
    write_partitioned(v.error_sketches(inputs.kept_rows(spark, folder), ["run_name", "pred_minute"]), out, ["day"])
    return stored_error_quantiles(spark, out)


def stored_error_quantiles(spark: SparkSession, path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Percentiles per run and lead over the days from `first_day` to `last_day`, from the
    sketches stored at `path`; forecasts and observations are not read."""
    # a period without scored rows has no files to take the columns from
    sketches = spark.read.schema("run_name string, pred_minute int, sketch binary, n long, day date").parquet(path)
    for day, keeps in ((first_day, F.col("day") >= F.lit(first_day)), (last_day, F.col("day") <= F.lit(last_day))):
        sketches = sketches.where(keeps) if day else sketches
    return v.sketched_quantiles(sketches, ["run_name", "pred_minute"])


@job
def error_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of relative error per run at 100 points."""
    return v.error_density(inputs.kept_rows(spark, folder, banded=False))


@job
def error_by_frame(spark: SparkSession, folder: str, skip_times: int = 0) -> DataFrame:
    """Error statistics per run and valid time; `skip_times` > 0 drops each run's first
    valid times (168 frames make the warm-up day of a 5-minute series) and sorts by time."""
    res = v.error_by_frame(inputs.aligned(spark, folder))
    if skip_times:
        res = frame_ops.ordered_series(res, "valid_ts", skip_times, ("run_name",))
    return res


@job
def frame_error_series(spark: SparkSession, folder: str, warmup_frames: int = 168) -> DataFrame:
    """Per-frame error statistics of each run in time order without its first
    `warmup_frames` valid times, so a daily-cycle series starts after a whole day."""
    return error_by_frame(spark, folder, skip_times=warmup_frames)


@job
def error_by_cell(spark: SparkSession, folder: str, stat: str = "median") -> DataFrame:
    """Error statistics per run and cell over time."""
    return v.error_by_cell(inputs.aligned(spark, folder), stat)


@job
def error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Median errors per time-of-day window and cell, model and baseline."""
    return v.error_by_hour(inputs.aligned(spark, folder), inputs.baseline(spark, folder), inputs.mask(spark, folder))


@job
def skill_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline over model median relative error per window and cell."""
    return v.skill_ratio(error_by_hour(spark, folder))


@job
def band_series(spark: SparkSession, folder: str, stat: str = "median") -> DataFrame:
    """Band-level forecast and observation series with their error."""
    return v.band_series(inputs.aligned(spark, folder), inputs.mask(spark, folder), inputs.bounds(spark, folder), stat)


@job
def band_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of band-level relative error."""
    return v.band_box_stats(band_series(spark, folder))


@job
def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Runs ranked by median relative error beside the baseline."""
    return v.run_leaderboard(inputs.kept_rows(spark, folder), inputs.baseline_kept_rows(spark, folder))


@job
def lead_minutes(spark: SparkSession, folder: str, start_minute: int = 10, horizon_minutes: int | None = None) -> DataFrame:
    """Lead labels inferred from the clock for every run's aligned rows."""
    return v.lead_minutes(inputs.aligned(spark, folder), start_minute, horizon_minutes)


@job
def weighted_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Region-weighted squared error of stored forecasts per run and origin."""
    weights = mask_ops.region_weights(spark)
    return v.weighted_loss(inputs.fused_forecasts(spark, folder), inputs.clean_cells(spark, folder), inputs.slot_sources(spark, folder), weights)


@job
def tag_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned rows tagged with the storm index level and band."""
    t = act_ops.tag_activity(inputs.aligned(spark, folder), inputs.activity(spark, folder))
    return t.select("run_name", "origin", "lead", "lat", "lon", "valid_ts", "level", "band_lo", "band_hi")


@job
def error_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Median relative error per activity band and well-observed cell."""
    t = act_ops.tag_activity(inputs.aligned(spark, folder), inputs.activity(spark, folder))
    return act_ops.error_by_activity(t, inputs.mask(spark, folder))


@job
def error_histogram_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Relative error distribution per activity band."""
    t = act_ops.tag_activity(inputs.aligned(spark, folder), inputs.activity(spark, folder))
    return act_ops.error_histogram_by_activity(t, inputs.mask(spark, folder))


@job
def storm_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Error-by-lead statistics per activity band."""
    return act_ops.storm_error_by_lead(inputs.kept_rows(spark, folder), inputs.activity(spark, folder))
