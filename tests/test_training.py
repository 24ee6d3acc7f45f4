"""The forecaster: exact fit, use of past values, and one run's forecasts at a time."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.plans import inputs, prepare, training


def test_forecasts_beat_the_day_before_and_belong_to_the_run(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    log = training.train_forecaster(spark, folder, "first", epochs=4, root=tmp_out)
    losses = {r["epoch"]: r["loss"] for r in log.where("split = 'validation'").collect()}
    assert sorted(losses) == [1, 2, 3, 4]

    again = training.train_forecaster(spark, folder, "first", epochs=4, root=tmp_out)
    assert again.count() == log.count()

    scored = training.score_samples(spark, folder, "second", root=tmp_out, epochs=2)
    assert {r[0] for r in scored.select("run_name").distinct().collect()} == {"second"}
    assert scored.select("lat", "lon").distinct().count() == len(training.observed_cells(spark, folder))

    cells = inputs.clean_cells(spark, folder)
    truth = cells.where("value > -1").select(F.col("ts").alias("valid_ts"), "lat", "lon", F.col("value").alias("truth"))
    before = cells.where("value > -1").select(F.expr("ts + interval 1 day").alias("valid_ts"), "lat", "lon", F.col("value").alias("before"))
    both = scored.join(truth, ["valid_ts", "lat", "lon"]).join(before, ["valid_ts", "lat", "lon"])
    ours, theirs = both.agg(F.avg((F.col("pred") - F.col("truth")) ** 2), F.avg((F.col("before") - F.col("truth")) ** 2)).first()
    assert ours < theirs


def test_issued_forecast_is_the_scored_one_and_ignores_what_follows(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    scored = training.score_samples(spark, folder, "first", root=tmp_out, epochs=2)
    origin = scored.agg(F.date_format(F.max("origin"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    want = {(r["lead"], r["lat"], r["lon"]): r["pred"] for r in scored.where(F.col("origin") == origin).collect()}
    issued = training.issue_forecast(spark, folder, origin, "first", tmp_out).collect()
    assert len(issued) == 24 * 75 * 73
    got = {(r["lead"], r["lat"], r["lon"]): r["pred"] for r in issued}
    assert want and all(np.isclose(got[k], v) for k, v in want.items())
    assert all(np.isfinite(v) for v in got.values())

    # a copy of the tables that ends at the origin
    cut = os.path.join(tmp_out, "cut")
    lines = prepare.parse_observations(spark, folder).where(F.col("ts") <= origin).select("file_name", "line_no")
    inputs.lines(spark, folder).join(lines, ["file_name", "line_no"], "left_semi").write.parquet(f"{cut}/tec_obs_lines.parquet")
    inputs.raw_drivers(spark, folder).where(F.col("obs_ts") <= origin).write.parquet(f"{cut}/imf_drivers.parquet")
    again = training.issue_forecast(spark, cut, origin, "first", tmp_out).collect()
    assert len(again) == len(issued)
    assert all(np.isclose(got[r["lead"], r["lat"], r["lon"]], r["pred"]) for r in again)


def test_input_ablation_beats_the_day_before(spark, data_dir):
    rows = training.input_ablation(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len({r[:3] for r in rows}) == len(rows) == 8
    assert len({(r["n_maps"], r["base_loss"]) for r in rows}) == 1 and rows[0]["n_maps"] > 0
    [default] = [r for r in rows if r[:3] == (True, False, True)]
    assert default["model_loss"] < default["base_loss"]
