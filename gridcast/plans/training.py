"""Model jobs: train, score every sample origin, rolling backtest, learned branch fusion.

Training samples come from the prepared frames, with the drivers normalised by a scaler fitted
on the training period and stored as a run artifact.  State (losses, parameter checkpoints,
scaler, forecasts) lives under `root`, by default a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.grid import grid_cells, grid_index, on_grid
from gridcast.functions.time import add_minutes, ts_lit
from gridcast.models import fusion, kernels, linear
from gridcast.operators import drivers as drv
from gridcast.operators import frames as frame_ops
from gridcast.operators import masks as mask_ops
from gridcast.operators import samples as smp
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.session import materialize, work_dir
from gridcast.sources import artifacts
from gridcast.sources.tables import write_partitioned
from gridcast.specs import DEFAULT_GRID, DEFAULT_SAMPLES, DEFAULT_TIME


def observed_cells(spark: SparkSession, folder: str) -> list[int]:
    """Places in a map of every grid cell that is observed at all (at most one per grid cell).

    A cell that no observation ever reached has neither a history nor a truth; all others
    are forecast, however rarely they are observed."""
    seen = inputs.clean_cells(spark, folder).where(F.col("value").isNotNull() & on_grid(F.col("lat"), F.col("lon")))
    return sorted(r[0] for r in seen.select(grid_index(F.col("lat"), F.col("lon"))).distinct().collect())


def _cell_weights(spark: SparkSession) -> np.ndarray:
    """The loss weight of each grid cell, in the order of the frames' values."""
    return np.array([r["weight"] for r in mask_ops.region_weights(spark).orderBy("lat", "lon").collect()])


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(inputs.frames(spark, folder).select("ts", "values"))


def _with_drivers(origins: DataFrame, scaled: DataFrame) -> DataFrame:
    """Origins with the normalised drivers last seen before them, 0 (the mean) where there are none."""
    features = drv.attach_driver_features(drv.driver_lookback(origins.select("origin"), scaled))
    last = F.array(*[F.coalesce(F.col(f), F.lit(0.0)) for f in linear.INPUTS["drivers"]])
    return origins.join(features, "origin", "left").select(*origins.columns, last.alias("drivers"))


def _stored_scale(spark: SparkSession, folder: str, root: str, run_name: str) -> DataFrame:
    return drv.apply_scaler(inputs.drivers(spark, folder), artifacts.load_artifact(spark, root, run_name, "scaler"))


def _training_origins(spark: SparkSession, folder: str, root: str, run_name: str) -> DataFrame:
    """Sample origins with their split and drivers; the scaler is fitted on the training period."""
    origins = smp.sample_origins(inputs.observed_bounds(spark, folder))
    origins = origins.join(F.broadcast(smp.chronological_split(origins)), "batch_id")
    trained_until = origins.where(F.col("split") == "train").agg(F.max("origin")).first()[0]
    artifacts.save_artifact(drv.fit_scaler(inputs.drivers(spark, folder), end=trained_until), root, run_name, "scaler")
    return materialize(_with_drivers(origins.select("origin", "split"), _stored_scale(spark, folder, root, run_name)))


@job
def train_forecaster(spark: SparkSession, folder: str, run_name: str = "linear", epochs: int = 8,
                     root: str | None = None, leads: int | None = None, uses: Sequence[str] = linear.DEFAULT_INPUTS) -> DataFrame:
    """Train the forecaster on the training batches, validating each epoch; returns the
    loss log.  Rerunning with the same `root` resumes from the latest checkpoint.

    `uses` names the inputs that are on: close always, and any of period, trend and drivers."""
    root = root or work_dir(spark, "train")
    leads = leads or DEFAULT_SAMPLES.target.length
    origins = _training_origins(spark, folder, root, run_name)
    return linear.train(_frames(spark, folder), origins, _cell_weights(spark), run_name, root, leads, epochs, inputs=uses)


def _forecast_cells(spark, folder, root, run_name, origins, name) -> tuple[DataFrame, DataFrame]:
    """Forecasts of `origins` (origin, batch_id), stored under `root` by run and day: the maps and the stored rows."""
    origins = _with_drivers(origins.select("origin", "batch_id"), _stored_scale(spark, folder, root, run_name))
    params = linear.load_params(spark, root, run_name)
    maps = materialize(linear.forecast(_frames(spark, folder), origins, params, _cell_weights(spark), observed_cells(spark, folder)))
    # whole maps are gathered by day, or every task would write a file to each day
    by_day = maps.withColumn("day", F.to_date("valid_ts")).hint("rebalance", "day")
    rows = linear.forecast_cells(by_day, F.lit(run_name).alias("run_name"), "batch_id", "origin", "lead", "valid_ts", "day")
    path = os.path.join(root, name)
    write_partitioned(rows.select(*[c for c in rows.columns if c != "day"], "day"), path, ["run_name", "day"])
    return maps, spark.read.parquet(path).where(F.col("run_name") == run_name)


@job
def score_samples(spark: SparkSession, folder: str, run_name: str = "linear", root: str | None = None,
                  epochs: int = 8) -> DataFrame:
    """Forecast every sample origin with the run's saved model (trained first when `root`
    holds none), writing forecasts with branch parts by run and day and the loss per batch."""
    root = root or work_dir(spark, "score")
    if not linear.has_params(spark, root, run_name):
        train_forecaster(spark, folder, run_name, epochs, root)
    origins = smp.sample_origins(inputs.observed_bounds(spark, folder))
    maps, stored = _forecast_cells(spark, folder, root, run_name, origins, "forecasts")
    write_partitioned(linear.batch_losses(maps, run_name), os.path.join(root, "batch_losses"), ["run_name"])
    return stored


@job
def rolling_backtest(spark: SparkSession, folder: str, run_name: str = "linear", root: str | None = None,
                     epochs: int = 8) -> DataFrame:
    """Forecast from origins one horizon apart with the stored scaler, so each valid time
    gets exactly one forecast, and store them by run and day."""
    root = root or work_dir(spark, "backtest")
    if not linear.has_params(spark, root, run_name):
        train_forecaster(spark, folder, run_name, epochs, root)
    origins = smp.backtest_origins(inputs.observed_bounds(spark, folder), DEFAULT_SAMPLES.target.length)
    return _forecast_cells(spark, folder, root, run_name, origins.withColumn("batch_id", F.col("k").cast("long")), "backtest")[1]


@job
def input_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What each input is worth: held-out loss of models with and without period maps, trend
    maps and drivers, beside the map of the day before."""
    origins = _training_origins(spark, folder, work_dir(spark, "ablation"), "ablation")
    products = linear.map_products(_frames(spark, folder), origins, _cell_weights(spark), DEFAULT_SAMPLES.target.length)
    schema = "uses_period boolean, uses_trend boolean, uses_drivers boolean, n_maps long, model_loss double, base_loss double"
    return spark.createDataFrame(linear.input_ablation(products), schema)


@job
def learn_map_kernels(spark: SparkSession, folder: str, run_name: str = "kernels", root: str | None = None) -> DataFrame:
    """How each cell's surroundings forecast it: per lead, the best kernels on the latest map
    and on that of the day before, with their losses on held-out origins.  The kernels are
    stored as a run artifact under `root`."""
    root = root or work_dir(spark, "kernels")
    origins = smp.sample_origins(inputs.observed_bounds(spark, folder))
    origins = origins.join(F.broadcast(smp.chronological_split(origins)), "batch_id")
    products = kernels.neighbour_products(inputs.frames(spark, folder), origins, _cell_weights(spark), DEFAULT_SAMPLES.target.length)
    artifacts.save_artifact(kernels.learn_kernels(products), root, run_name, "map_kernels")
    return artifacts.load_artifact(spark, root, run_name, "map_kernels")


@job
def issue_forecast(spark: SparkSession, folder: str, origin=None, run_name: str = "linear", root: str | None = None,
                   epochs: int = 8) -> DataFrame:
    """Maps of the whole grid for the leads after `origin` (default: the latest observed slot),
    beside the value of the day before.

    Uses the model and scaler stored under `root` (trained first when there are none) and
    nothing observed after the origin.  The forecast is stored by valid day and origin;
    issuing an origin again replaces it.  Without any observation the result is empty."""
    root = root or work_dir(spark, "issue")
    leads = DEFAULT_SAMPLES.target.length
    columns = "origin timestamp, lead int, valid_ts timestamp, lat double, lon double, pred double, baseline double"
    if origin is None:
        latest = inputs.catalog(spark, folder).where("present").agg(F.date_format(F.max("ts"), "yyyy-MM-dd HH:mm:ss"))
        origin = latest.first()[0]
        if origin is None:
            return spark.createDataFrame([], columns)
    if not linear.has_params(spark, root, run_name):
        train_forecaster(spark, folder, run_name, epochs, root)
    at = ts_lit(origin)
    cells = inputs.clean_cells(spark, folder).where(F.col("ts") <= at)
    raw_drivers = inputs.raw_drivers(spark, folder).where(F.col("obs_ts") <= at)
    scaled = drv.apply_scaler(drv.prepare_drivers(raw_drivers, end=origin), artifacts.load_artifact(spark, root, run_name, "scaler"))
    issued = _with_drivers(spark.range(1).select(at.alias("origin"), F.lit(0).cast("long").alias("batch_id")), scaled)

    # every past map that a forecast from this origin looks at
    day, step = 1440, DEFAULT_TIME.lead_minutes
    back = sorted({0, step, 21 * 60, day, *(day - step * lead for lead in range(1, leads + 1))})
    spots = grid_cells(spark).select("lat", "lon", F.explode(F.array(*[add_minutes(at, -m) for m in back])).alias("valid_ts"))
    past = materialize(frame_ops.with_filled_value(spots, cells, frame_ops.slot_sources(cells), "value").withColumnRenamed("valid_ts", "ts"))
    frames = frame_ops.cells_to_frames(past, fill=linear.MISSING)
    maps = linear.forecast(frames, issued, linear.load_params(spark, root, run_name), _cell_weights(spark), np.arange(DEFAULT_GRID.n_cells))
    before = past.select(add_minutes(F.col("ts"), day).alias("valid_ts"), "lat", "lon", F.col("value").alias("baseline"))
    scored = linear.forecast_cells(maps, "origin", "lead", "valid_ts").join(before, ["valid_ts", "lat", "lon"])
    out = scored.select("origin", "lead", "valid_ts", "lat", "lon", "pred", "baseline")
    path = os.path.join(root, "issued")
    keys = {"run": F.lit(run_name), "day": F.to_date("valid_ts"), "issued": F.date_format("origin", "yyyyMMdd'T'HHmmss")}
    write_partitioned(out.withColumns(keys), path, list(keys))
    stored = spark.read.parquet(path).where((F.col("run") == run_name) & (F.col("issued") == F.date_format(at, "yyyyMMdd'T'HHmmss")))
    return stored.select(out.columns)


@job
def fuse_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's forecast rebuilt from its stored branch maps by learned longitude
    matrices (least squares per run), beside the stored fused forecast."""
    fc = inputs.forecasts(spark, folder)
    return fusion.fuse(fc, materialize(fusion.fit_fusion(fc)), keep=["pred"])
