"""Sampling jobs: origins, schedules, assembled samples, splits and backtest origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_lit
from gridcast.operators import samples as smp
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.session import work_dir
from gridcast.specs import DEFAULT_SAMPLES, SampleSpec


def _bounds(spark, folder, start, end) -> DataFrame:
    b = inputs.observed_bounds(spark, folder)
    if start is not None:
        b = b.withColumn("start", ts_lit(start))
    if end is not None:
        b = b.withColumn("end", ts_lit(end))
    return b


@job
def sample_origins(spark: SparkSession, folder: str, start=None, end=None,
                   spec: SampleSpec = DEFAULT_SAMPLES) -> DataFrame:
    """Training origins in full batches over [start, end] (default: the observed span)."""
    return smp.sample_origins(_bounds(spark, folder, start, end), spec)


@job
def sample_schedule(spark: SparkSession, folder: str, spec: SampleSpec = DEFAULT_SAMPLES) -> DataFrame:
    """The frame times of every origin's history branches and targets."""
    return smp.sample_schedule(sample_origins(spark, folder, spec=spec), spec)


@job
def assemble_samples(spark: SparkSession, folder: str, spec: SampleSpec = DEFAULT_SAMPLES,
                     dropped_out: str | None = None) -> DataFrame:
    """Training samples with complete frame stacks; the origins dropped for missing frames are
    reported at `dropped_out`."""
    sched = sample_schedule(spark, folder, spec)
    frames = inputs.frames(spark, folder)
    smp.dropped_samples(sched, frames).write.mode("overwrite").parquet(dropped_out or work_dir(spark, "dropped-samples"))
    return smp.assemble_samples(sched, frames, spec)


@job
def chronological_split(spark: SparkSession, folder: str, ratio: float = 0.8) -> DataFrame:
    """Batches split in time order into training and validation."""
    return smp.chronological_split(sample_origins(spark, folder), ratio)


@job
def backtest_origins(spark: SparkSession, folder: str, start=None, end=None, leads: int = 24) -> DataFrame:
    """Backtest origins one horizon apart over [start, end]."""
    return smp.backtest_origins(_bounds(spark, folder, start, end), leads)
