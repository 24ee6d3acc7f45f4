"""Properties checked against brute-force versions on generated inputs."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.functions.series import forward_fill, runs_of
from gridcast.operators import frames
from gridcast.specs import GridSpec

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.lists(st.integers(-5, 5), min_size=1, max_size=30), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [(g, float(x)) for g, xs in enumerate(groups) for x in xs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: (r["a"], r["b"], r["c"]) for r in exact_quantiles(df, ["g"], "x", {"a": 0.1, "b": 0.5, "c": 0.9}).collect()}
    for g, xs in enumerate(groups):
        want = np.percentile(np.array(xs, dtype=float), [10, 50, 90])
        assert np.allclose(got[g], want)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=40), st.integers(1, 7))
def test_forward_fill_matches_step_by_step(spark, values, block):
    rows = [(i, i // block, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, b int, v double")
    got = [r["v"] for r in forward_fill(df, ["v"], "k", "b").orderBy("k").collect()]
    want, last = [], None
    for v in values:
        last = v if v is not None else last
        want.append(None if last is None else float(last))
    assert got == want


@SETTINGS
@given(st.sets(st.integers(0, 60), min_size=1, max_size=40), st.integers(1, 9))
def test_runs_are_maximal(spark, ks, block):
    df = spark.createDataFrame([(k, k // block) for k in sorted(ks)], "k int, b int")
    got = sorted(tuple(r) for r in runs_of(df, "k", "b").groupBy("run_start").agg(F.min("k"), F.max("k")).collect())
    want, start, prev = [], None, None
    for k in sorted(ks):
        if prev is None or k != prev + 1:
            if start is not None:
                want.append((start, start, prev))
            start = k
        prev = k
    want.append((start, start, prev))
    assert got == sorted(want)


@SETTINGS
@given(st.dictionaries(st.tuples(st.integers(0, 3), st.integers(0, 4)), st.floats(-5, 50, allow_nan=False), min_size=1, max_size=20))
def test_cells_frames_round_trip(spark, cells):
    g = GridSpec(lat_min=10, lat_step=1, n_lat=4, lon_min=-4, lon_step=2, n_lon=5)
    t = dt.datetime(2015, 3, 1)
    rows = [(t, 10.0 + r, -4.0 + 2 * c, v) for (r, c), v in cells.items()]
    df = spark.createDataFrame(rows, "ts timestamp, lat double, lon double, value double")
    f = frames.cells_to_frames(df, g)
    back = {(r["lat"], r["lon"]): r["value"] for r in frames.frames_to_cells(f, g).where("value IS NOT NULL").collect()}
    assert back == {(10.0 + r, -4.0 + 2 * c): v for (r, c), v in cells.items()}
    assert f.collect()[0]["n_cells"] == len(cells)
