"""The intermediate tables every job starts from, built lazily from a folder of tables.

Each function returns a plan, not data: jobs that need the same intermediate (clean
cells for truth and for the coverage mask, say) get identical sub-plans, which Spark
computes once per query through exchange reuse.
"""

from __future__ import annotations

import functools
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import cells as cells_ops
from gridcast.operators import frames as frame_ops
from gridcast.operators import masks as mask_ops
from gridcast.operators import verify as verify_ops
from gridcast.operators.activity import read_activity_index
from gridcast.operators.drivers import apply_scaler, fit_scaler, prepare_drivers
from gridcast.operators.losses import loss_history
from gridcast.session import materialize
from gridcast.sources.forecasts import ingest_forecasts
from gridcast.sources.observations import parse_observations
from gridcast.sources.tables import read_table

_scope: ContextVar[dict | None] = ContextVar("gridcast_job_scope", default=None)


def job(fn):
    """Run a job in a scope where each shared intermediate is built (and materialised)
    once; the scope closes when the outermost job returns, so nothing outlives the call."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if _scope.get() is not None:
            return fn(*args, **kwargs)
        token = _scope.set({})
        try:
            return fn(*args, **kwargs)
        finally:
            _scope.reset(token)

    return wrapper


def _shared(fn):
    @functools.wraps(fn)
    def wrapper(spark, folder, *args, **kwargs):
        cache = _scope.get()
        if cache is None:
            return fn(spark, folder, *args, **kwargs)
        key = (fn.__name__, folder, args, tuple(sorted(kwargs.items())))
        if key not in cache:
            cache[key] = fn(spark, folder, *args, **kwargs)
        return cache[key]

    return wrapper


@_shared
def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tec_obs_lines")


@_shared
def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_observations(lines(spark, folder))


@_shared
def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Clean cells, materialised once: truth, masks, baselines and frames all read them."""
    return materialize(cells_ops.obs_cells(parsed(spark, folder)))


@_shared
def observed_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """One row (start, end): the earliest and latest observation time."""
    return parsed(spark, folder).agg(F.min("ts").alias("start"), F.max("ts").alias("end"))


@_shared
def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return mask_ops.cell_coverage(clean_cells(spark, folder))


@_shared
def mask(spark: SparkSession, folder: str, cutoff: float = 80.0) -> DataFrame:
    return mask_ops.coverage_mask(coverage(spark, folder), cutoff)


@_shared
def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return frame_ops.frame_catalog(clean_cells(spark, folder))


@_shared
def frames_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Frames of the observed times only, unobserved cells null."""
    return frame_ops.obs_frames(clean_cells(spark, folder))


@_shared
def frames(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared (gap-filled) frame series."""
    return frame_ops.prepare_frames(clean_cells(spark, folder))


@_shared
def slot_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The observed time behind each slot of the gap-filled series: one row per slot."""
    return materialize(frame_ops.slot_sources(clean_cells(spark, folder)))


@_shared
def raw_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tec_forecasts")


@_shared
def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated forecasts with their branch outputs, materialised once."""
    return materialize(ingest_forecasts(raw_forecasts(spark, folder)))


@_shared
def fused_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated forecasts without branch outputs, which are then never read from the
    table; materialised once for the joins that compare forecasts with observations."""
    raw = raw_forecasts(spark, folder).drop("close", "period", "trend")
    return materialize(ingest_forecasts(raw).drop("day"))


@_shared
def bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run band edges.  Deduplication keeps every key, so the raw rows have the same
    latitudes; a plain scan with a map-side aggregate is enough."""
    raw = raw_forecasts(spark, folder).select("run_name", F.col("mlat").alias("lat"))
    return verify_ops.run_band_bounds(raw)


@_shared
def aligned(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(verify_ops.align_forecast_truth(fused_forecasts(spark, folder), clean_cells(spark, folder)))


@_shared
def baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The previous-day baseline.  It is scored only where there is a truth, so the aligned rows
    have all of its times and cells; they are far fewer than the forecasts.  Stored, as it is small
    and joined with rows that are read twice."""
    return materialize(verify_ops.persistence_baseline(aligned(spark, folder), clean_cells(spark, folder)))


@_shared
def kept_rows(spark: SparkSession, folder: str, banded: bool = True) -> DataFrame:
    """Rows the error-by-lead statistics keep (banded) or the distribution reports use."""
    b = bounds(spark, folder) if banded else None
    return verify_ops.scored_rows(aligned(spark, folder), mask(spark, folder), b)


@_shared
def baseline_kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = verify_ops.with_baseline(aligned(spark, folder), baseline(spark, folder))
    return verify_ops.scored_rows(rows, mask(spark, folder), bounds(spark, folder))


@_shared
def activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_activity_index(read_table(spark, folder, "dst_index"))


@_shared
def raw_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "imf_drivers")


@_shared
def drivers(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_drivers(raw_drivers(spark, folder))


@_shared
def scaled_drivers(spark: SparkSession, folder: str) -> DataFrame:
    d = drivers(spark, folder)
    return apply_scaler(d, fit_scaler(d))


@_shared
def raw_losses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_losses")


@_shared
def history(spark: SparkSession, folder: str) -> DataFrame:
    return loss_history(raw_losses(spark, folder))
