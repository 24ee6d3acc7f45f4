"""Plan shape: built-in operators on the hot path, pruned scans, pruned partitions."""

import os

from pyspark.sql import functions as F

from gridcast.operators.frames import scan_time_range
from gridcast.plans import inputs, prepare, verification
from gridcast.sources.forecasts import ingest_forecasts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_in_its_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(verification.error_by_lead(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_band_bounds_read_two_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(inputs.bounds(spark, folder))
    assert "ReadSchema: struct<run_name:string,mlat:double>" in plan


def test_stored_frames_prune_day_partitions(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_out, "frames")
    prepare.prepare_frames(spark, folder, out=out, cells_out=os.path.join(tmp_out, "cells"))
    stored = spark.read.parquet(out)
    days = sorted(r["day"] for r in stored.select("day").distinct().collect())
    scanned = scan_time_range(stored, f"{days[0]} 06:00:00", f"{days[0]} 07:00:00", pad_days=0)
    plan = _plan(scanned)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert scanned.select(F.to_date("ts").alias("d")).distinct().count() == 1


def test_frame_error_series_drops_each_runs_first_times(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    by_run = {}
    for r in verification.error_by_frame(spark, folder).collect():
        by_run.setdefault(r["run_name"], []).append(r)
    want = []
    for run in sorted(by_run):
        want += sorted(by_run[run], key=lambda r: r["valid_ts"])[20:]
    assert want
    got = verification.frame_error_series(spark, folder, warmup_frames=20).collect()
    assert [(r["run_name"], r["valid_ts"], r["n"]) for r in got] == [(r["run_name"], r["valid_ts"], r["n"]) for r in want]


def test_display_frames_reverse_latitude_rows(spark, data_dir):
    import numpy as np

    folder = os.path.join(data_dir, "sf0.001")
    src = {r["ts"]: r["values"] for r in inputs.frames(spark, folder).select("ts", "values").limit(5).collect()}
    got = prepare.display_frames(spark, folder).where(F.col("ts").isin(list(src))).collect()
    assert len(got) == len(src)
    for r in got:
        a = np.array(src[r["ts"]], dtype=float).reshape(75, 73)
        assert (r["n_rows"], r["n_cols"]) == (75, 73)
        assert np.array_equal(np.array(r["values"], dtype=float), a[::-1].ravel())


def test_scoring_does_not_read_branch_outputs(spark, data_dir):
    raw = inputs.raw_forecasts(spark, os.path.join(data_dir, "odd"))
    fused = ingest_forecasts(raw.drop("close", "period", "trend"))
    plan = _plan(fused)
    assert "trend" not in plan and "SortAggregate" not in plan
    assert not fused.exceptAll(ingest_forecasts(raw).select(fused.columns)).count()
