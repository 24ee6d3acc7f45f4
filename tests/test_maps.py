"""Movie frames, history feature maps, snapshots at listed times and driver files, by brute force."""

import datetime as dt
import os

import numpy as np
import pytest

from gridcast.operators import frames as frame_ops
from gridcast.operators import stencils
from gridcast.plans import inputs, prepare, verification
from gridcast.sources.arrays import read_array_files, write_npy_frames
from gridcast.sources.driver_files import import_driver_files
from gridcast.specs import Branch, GridSpec

FRAMES = "ts timestamp, values array<double>"


def test_history_feature_maps_match_plain_loops(spark):
    grid, history = GridSpec(n_lat=4, n_lon=5), Branch("closeness", 2, 3)
    rng = np.random.default_rng(1)
    start = dt.datetime(2015, 3, 1, 23, 30)
    times = [start + dt.timedelta(minutes=5 * i) for i in range(16)]
    maps = {t: rng.normal(size=(4, 5)) for i, t in enumerate(times) if i != 9}
    frames = spark.createDataFrame([(t, m.ravel().tolist()) for t, m in maps.items()], FRAMES)
    origins = spark.createDataFrame([(t,) for t in times[::2]] + [(times[5],)], "origin timestamp")
    filters = [("random", 0.5, rng.normal(size=(3, 3, 3))), *stencils.default_filters(3)]

    want = {}
    for origin in [*times[::2], times[5]]:
        layers = [maps.get(origin - dt.timedelta(minutes=10 * i)) for i in range(3)]
        if any(x is None for x in layers):
            continue
        for name, bias, kernels in filters:
            r, out = kernels.shape[1] // 2, np.full((4, 5), bias)
            for layer, kernel in zip(layers, kernels, strict=True):
                padded = np.pad(layer, r)
                out += [[(padded[i : i + 2 * r + 1, j : j + 2 * r + 1] * kernel).sum() for j in range(5)] for i in range(4)]
            want[origin, name] = out.ravel()
    got = stencils.history_feature_maps(frames, origins, history, filters, grid).collect()
    assert {(r["origin"], r["filter"]) for r in got} == set(want) and len(got) == len(want) > 8
    for r in got:
        assert np.allclose(r["values"], want[r["origin"], r["filter"]], atol=1e-9)


def test_movie_frames(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    seen = {r["ts"]: r["values"] for r in prepare.obs_frames(spark, folder).collect()}
    every = prepare.movie_frames(spark, folder).select("frame_no", "ts", "scale_min", "scale_max").collect()
    assert [r["ts"] for r in sorted(every)] == sorted(seen)
    assert sorted(r["frame_no"] for r in every) == list(range(len(seen)))
    values = [v for frame in seen.values() for v in frame if v is not None and v > -1]
    assert {(r["scale_min"], r["scale_max"]) for r in every} == {(min(values), max(values))}

    picked = sorted(seen)[5:40:7]
    some = sorted(prepare.movie_frames(spark, folder, times=[*picked, picked[0], dt.datetime(1999, 1, 1)]).collect())
    assert [r["ts"] for r in some] == picked
    source = np.array([-1.0 if v is None else v for v in seen[picked[1]]]).reshape(75, 73)
    padded = np.pad(source, 3)
    want = np.array([[np.median(padded[i : i + 7, j : j + 7]) for j in range(73)] for i in range(75)])[::-1].ravel()
    assert some[1]["values"] == [None if v <= -1 else v for v in want.tolist()]


def test_snapshots_by_step_and_at_listed_times(spark):
    start = dt.datetime(2015, 3, 1)
    frames = spark.createDataFrame([(start + dt.timedelta(minutes=30 * i), [float(i)]) for i in range(9)], FRAMES)
    assert sorted(r["values"][0] for r in frame_ops.select_snapshots(frames, start, start + dt.timedelta(hours=4), 2).collect()) == [0, 4, 8]
    assert sorted(r["values"][0] for r in frame_ops.select_snapshots(frames, "2015-03-01 00:30:00", "2015-03-01 03:00:00").collect()) == [1, 3, 5]
    times = [start + dt.timedelta(minutes=m) for m in (60, 60, 75, 240)]
    assert sorted(r["values"][0] for r in frame_ops.at_times(frames, times).collect()) == [2, 8]
    with pytest.raises(ValueError):
        frame_ops.select_snapshots(frames, start, start, 0)


def test_sketches_stay_near_the_exact_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exact = {(r["lat"], r["lon"]): r["n_obs"] for r in prepare.cell_coverage(spark, folder).collect()}
    approx = {(r["lat"], r["lon"]): r[2] for r in prepare.approx_cell_coverage(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())

    rows = {}
    for r in inputs.kept_rows(spark, folder).select("run_name", "pred_minute", "rel_err").collect():
        rows.setdefault(r[:2], []).append(r[2])
    found = verification.error_quantiles_approx(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        errors = np.sort(rows[r["run_name"], r["pred_minute"]])
        for p, q in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert np.searchsorted(errors, q, "left") <= p * len(errors) + 1 and np.searchsorted(errors, q, "right") >= p * len(errors) - 1


def test_driver_files_keep_readable_rows_and_set_others_aside(spark, tmp_out):
    # Made-up rows, some of them damaged on purpose.
    os.mkdir(f"{tmp_out}/csv")
    with open(f"{tmp_out}/csv/a.csv", "w") as f:
        f.write("datetime,By,Bz,Vx,Np\n2015-03-01 00:00:00.000001,1.5,,-inf,4\n2015-03-01 00:00:00.000001,1.5,,-inf,4\nyesterday,1,2,3,4\n")
    with open(f"{tmp_out}/csv/b.csv", "w") as f:
        f.write("datetime,By,Bz,Vx,Np\n2015-03-02 00:02:00,1,2,3,4e0\n2015-03-02 00:05:00,1,x,3,4\n,1,2,3,4\n2015-03-02 00:10:00,1,2\n")
    got = import_driver_files(spark, f"{tmp_out}/csv", quarantine=f"{tmp_out}/bad").collect()
    first = (dt.datetime(2015, 3, 1, 0, 0, 0, 1), 1.5, None, float("-inf"), 4.0)
    late = (dt.datetime(2015, 3, 2, 0, 2), 1.0, 2.0, 3.0, 4.0)
    assert sorted(map(tuple, got), key=repr) == [first, first, late]
    bad = spark.read.parquet(f"{tmp_out}/bad").collect()
    assert sorted(r["file_name"][-5:] for r in bad) == ["a.csv", "b.csv", "b.csv", "b.csv"]
    assert import_driver_files(spark, f"{tmp_out}/csv", end="2015-03-01 00:00:00.000001").count() == 2


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_exported_arrays_are_read_back(spark, tmp_out, scheme):
    times = [dt.datetime(2015, 3, 1, 23, 55), dt.datetime(2015, 3, 2)]
    frames = spark.createDataFrame([(t, [1.5, None, -1.0, float(i)]) for i, t in enumerate(times)], FRAMES)
    write_npy_frames(frames, f"{scheme}{tmp_out}/arrays", 2, 2, "pred")
    assert sorted(os.listdir(f"{tmp_out}/arrays")) == ["20150301", "20150302"]
    got = sorted(read_array_files(spark, f"{scheme}{tmp_out}/arrays").select("ts", "kind", "shape", "values").collect())
    assert [tuple(r) for r in got] == [(t, "pred", [2, 2], [1.5, None, -1.0, float(i)]) for i, t in enumerate(times)]


@pytest.mark.parametrize("size", range(3, 32, 4))
def test_running_medians_are_the_medians_of_each_window(size):
    rng = np.random.default_rng(size)
    block = np.round(rng.gamma(2, 5, (3, 12, 10)), 1)
    block[rng.random(block.shape) < 0.3] = -1
    block[2] = 4.0  # a map of equal values
    r = size // 2
    padded = np.pad(block, ((0, 0), (r, r), (r, r)))
    want = [[[np.median(padded[f, i : i + size, j : j + size]) for j in range(10)] for i in range(12)] for f in range(3)]
    assert np.array_equal(stencils.running_medians(block, size), want)
    assert np.array_equal(stencils.sorted_medians(block, size), want)
