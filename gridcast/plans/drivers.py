"""Driver and activity-index jobs: regular solar-wind series, gaps, scaler, storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import activity as act_ops
from gridcast.operators import drivers as drv
from gridcast.operators.samples import sample_origins
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.session import work_dir
from gridcast.sources import artifacts
from gridcast.sources.tables import read_table, stored


@job
def prepare_drivers(spark: SparkSession, folder: str, start=None, end=None, out: str | None = None) -> DataFrame:
    """One driver row per 5-minute slot, infinities cleaned and gaps filled forward; stored by
    day at `out`."""
    d = drv.prepare_drivers(inputs.raw_drivers(spark, folder), start, end)
    return stored(d.withColumn("day", F.to_date("ts")), out or work_dir(spark, "drivers"), ["day"]).drop("day")


@job
def driver_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of slots with no driver measurement."""
    return drv.driver_gaps(inputs.raw_drivers(spark, folder))


@job
def fit_scaler(spark: SparkSession, folder: str, start=None, end=None, out: str | None = None,
               run_name: str = "drivers") -> DataFrame:
    """Mean and sample deviation per driver, stored under `out` as a run artifact."""
    root = out or work_dir(spark, "scaler")
    artifacts.save_artifact(drv.fit_scaler(inputs.drivers(spark, folder), start, end), root, run_name, "scaler")
    return artifacts.load_artifact(spark, root, run_name, "scaler")


@job
def apply_scaler(spark: SparkSession, folder: str, scaler=None) -> DataFrame:
    """Normalised drivers; without a stored `scaler` one is fitted on the whole series."""
    d = inputs.drivers(spark, folder)
    return drv.apply_scaler(d, drv.fit_scaler(d) if scaler is None else scaler)


@job
def read_activity_index(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The hourly storm index for [start, end)."""
    return act_ops.read_activity_index(read_table(spark, folder, "dst_index"), start, end)


@job
def storm_events(spark: SparkSession, folder: str, threshold: float = -50.0) -> DataFrame:
    """Storm episodes: runs of hours below `threshold`."""
    return act_ops.storm_events(inputs.activity(spark, folder), threshold)


@job
def driver_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Each training origin's normalised 288-slot driver history, oldest first."""
    origins = sample_origins(inputs.observed_bounds(spark, folder))
    return drv.driver_lookback(origins, inputs.scaled_drivers(spark, folder))


@job
def attach_driver_features(spark: SparkSession, folder: str) -> DataFrame:
    """Last value and mean of each driver over each origin's look-back."""
    return drv.attach_driver_features(driver_lookback(spark, folder))
