"""Learned kernels and branch matrices: planted ones are found again, also from maps with gaps."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.models import fusion, kernels
from gridcast.plans import inputs, training
from gridcast.specs import GridSpec

START = dt.datetime(2020, 1, 1)


def test_planted_kernels_are_recovered(spark):
    grid, rng, leads = GridSpec(n_lat=9, n_lon=8), np.random.default_rng(2), 2
    latest, previous = rng.normal(size=(2, 9)) / 6  # small enough for the series to stay small
    maps = {}
    for slot in range(0, 24 * 6 * 2):  # ten-minute maps of two days; on the second, each follows from the kernels
        now = rng.normal(size=(9, 8))
        if slot >= 145:
            now = (kernels.neighbourhoods(maps[slot - 1], 3) @ latest + kernels.neighbourhoods(maps[slot - 144], 3) @ previous + 0.5).reshape(9, 8)
        maps[slot] = now
    at = {slot: START + dt.timedelta(minutes=10 * slot) for slot in maps}
    del maps[150]  # a gap in the series
    frames = spark.createDataFrame([(at[s], m.ravel().tolist()) for s, m in maps.items()], "ts timestamp, values array<double>")
    used = range(144, 152)
    origins = spark.createDataFrame([(at[s], "train" if s < 149 else "validation") for s in used], "origin timestamp, split string")
    weights = rng.uniform(1, 2, 72)
    found = {r["lead"]: r for r in kernels.learn_kernels(kernels.neighbour_products(frames, origins, weights, leads, 3, grid), 3).collect()}
    assert np.allclose(found[1]["latest"], latest, atol=1e-5) and np.allclose(found[1]["previous"], previous, atol=1e-5)
    assert found[1]["bias"] == pytest.approx(0.5, abs=1e-5) and found[1]["val_loss"] < 1e-6 < found[1]["cell_loss"]

    for lead, row in found.items():  # against a fit on all rows at once
        blocks = {"train": [], "validation": []}
        for s in used:
            if {s, s + lead, s + lead - 144} <= set(maps):
                x = [kernels.neighbourhoods(maps[s], 3), kernels.neighbourhoods(maps[s + lead - 144], 3), np.ones((72, 1)), maps[s + lead].reshape(-1, 1)]
                blocks["train" if s < 149 else "validation"].append(np.hstack(x) * np.sqrt(weights)[:, None])
        fitted = np.vstack(blocks["train"])
        theta = np.linalg.lstsq(fitted[:, :-1], fitted[:, -1], rcond=None)[0]
        losses = [((np.vstack(b)[:, :-1] @ theta - np.vstack(b)[:, -1]) ** 2).sum() / len(b) for b in blocks.values()]
        assert (row["n_train"], row["n_val"]) == tuple(len(b) for b in blocks.values())
        assert np.allclose([row["train_loss"], row["val_loss"]], losses, rtol=1e-6, atol=1e-6)


def test_kernels_beat_the_cell_alone_on_stored_observations(spark, data_dir, tmp_out):
    rows = training.learn_map_kernels(spark, os.path.join(data_dir, "sf0.01"), root=tmp_out).collect()
    assert sorted(r["lead"] for r in rows) == list(range(1, 25))
    assert all(r["val_loss"] < r["cell_loss"] < r["base_loss"] for r in rows)


def test_planted_branch_matrices_are_recovered_from_incomplete_maps(spark):
    grid, rng = GridSpec(n_lat=4, n_lon=5), np.random.default_rng(4)
    planted = rng.normal(size=(3, 5, 5))
    rows = []
    for origin in range(60):
        x = rng.normal(size=(3, 4, 5))
        y = np.einsum("brk,bkc->rc", x, planted)
        gone = rng.random((4, 5)) < 0.15
        for r in range(4):
            for c in range(5):
                branches = [float(v) for v in x[:, r, c]]
                rows.append(("a", START + dt.timedelta(hours=origin), 1, 15.0 + r, -110.0 + 2 * c, *branches, None if gone[r, c] else float(y[r, c])))
    schema = "run_name string, origin timestamp, lead int, lat double, lon double, close double, period double, trend double, pred double"
    table = spark.createDataFrame([*rows, ("no branches", START, 1, 15.0, -110.0, None, None, None, 1.0)], schema)
    found = fusion.fit_fusion(table, grid=grid)
    [matrices] = [r["matrices"] for r in found.where("run_name = 'a'").collect()]
    assert np.allclose(np.reshape(matrices, planted.shape), planted, atol=1e-6)
    fused = table.join(fusion.fuse(table, found, grid), ["run_name", "origin", "lead", "lat", "lon"])
    assert fused.count() == len(rows) + 1
    assert fused.where("run_name = 'a'").agg(F.max(F.abs(F.col("fused") - F.col("pred")))).first()[0] < 1e-5
    assert fused.where("fused is null").count() == 1


def test_stored_forecasts_are_rebuilt_from_their_branches(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fused = training.fuse_branches(spark, folder)
    assert fused.count() == inputs.forecasts(spark, folder).count()
    misses, spread = fused.where("pred > -0.5").agg(F.avg((F.col("fused") - F.col("pred")) ** 2), F.variance("pred")).first()
    assert misses < 0.1 * spread


def test_fused_maps_carry_the_forecast_along(spark, capsys):
    grid = GridSpec(n_lat=1, n_lon=2)
    schema = "run_name string, origin timestamp, lead int, lat double, lon double, close double, period double, trend double, pred double"
    rows = [("a", START, 1, 15.0, lon, value, None, None, 2 * value) for lon, value in ((-110.0, 1.0), (-108.0, 3.0), (-50.0, 7.0))]
    matrices = spark.createDataFrame([("a", [2.0, 0.0, 0.0, 2.0] + [0.0] * 8)], "run_name string, matrices array<double>")
    fused = fusion.fuse(spark.createDataFrame(rows, schema), matrices, grid, keep=["pred"])
    assert {(r["lon"], r["pred"], r["fused"]) for r in fused.collect()} == {(-110.0, 2.0, 2.0), (-108.0, 6.0, 6.0), (-50.0, 14.0, None)}
