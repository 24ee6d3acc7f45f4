"""Writers: round trips, idempotent reruns and merges by key."""

import os

from pyspark.sql import functions as F

from compare import rows_of_spark
from gridcast.plans import inputs, prepare, verification
from gridcast.sources.forecasts import merge_forecasts
from gridcast.sources.observations import parse_observations, read_observation_text


def test_clean_cells_written_by_day_and_rerun_is_idempotent(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_out, "cells")
    prepare.obs_cells(spark, folder, out=out)
    prepare.obs_cells(spark, folder, out=out)
    cells = prepare.obs_cells(spark, folder)
    back = spark.read.parquet(out)
    assert "day" in back.columns
    assert rows_of_spark(back.drop("day").select("ts", "lat", "lon", "value")) == rows_of_spark(cells)


def _halves(spark, folder, name, tmp_out, first):
    """Two folders that each hold the rows of one half of a table."""
    rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    for half, condition in (("a", first), ("b", ~first)):
        rows.where(condition).write.parquet(os.path.join(tmp_out, half, f"{name}.parquet"))
    return os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b")


def test_cells_and_frames_of_two_halves_are_those_of_the_whole(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    # alternate lines, so that both halves touch every day
    halves = _halves(spark, folder, "tec_obs_lines", tmp_out, F.col("line_no") % 2 == 0)
    cells, frames = os.path.join(tmp_out, "cells"), os.path.join(tmp_out, "frames")
    for half in (*halves, halves[0]):
        prepare.prepare_frames(spark, half, out=frames, cells_out=cells)
    columns = ["ts", "lat", "lon", "value"]
    assert rows_of_spark(spark.read.parquet(cells).select(*columns)) == rows_of_spark(prepare.obs_cells(spark, folder).select(*columns))
    whole = prepare.prepare_frames(spark, folder)
    assert rows_of_spark(spark.read.parquet(frames).select(*whole.columns)) == rows_of_spark(whole)


def test_forecasts_of_two_halves_are_those_of_the_whole(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    halves = _halves(spark, folder, "tec_forecasts", tmp_out, F.col("lead") % 2 == 0)
    out = os.path.join(tmp_out, "forecasts")
    for half in (*halves, halves[0]):
        verification.ingest_forecasts(spark, half, out=out)
    whole = verification.ingest_forecasts(spark, folder)
    assert rows_of_spark(spark.read.parquet(out).select(*whole.columns)) == rows_of_spark(whole)


def test_frames_and_catalog_written_by_day(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    fo, co, qo = (os.path.join(tmp_out, x) for x in ("frames", "catalog", "quarantine"))
    kept = os.path.join(tmp_out, "kept")
    first = prepare.prepare_frames(spark, folder, out=fo, cells_out=kept, catalog_out=co, quarantine=qo).count()
    again = prepare.prepare_frames(spark, folder, out=fo, cells_out=kept, catalog_out=co, quarantine=qo)
    assert spark.read.parquet(fo).count() == first
    assert rows_of_spark(again.drop("values")) == rows_of_spark(inputs.frames(spark, folder).drop("values"))
    assert spark.read.parquet(co).count() == spark.read.parquet(co).select("ts").distinct().count()


def test_forecast_merge_never_duplicates(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "tec_forecasts.parquet"))
    out = os.path.join(tmp_out, "forecasts")
    merge_forecasts(raw, out)
    merge_forecasts(raw.limit(500), out)
    stored = spark.read.parquet(out)
    want = verification.ingest_forecasts(spark, folder)
    cols = ["run_name", "origin", "lead", "lat", "lon", "pred", "close", "period", "trend"]
    assert rows_of_spark(stored.select(*cols)) == rows_of_spark(want.select(*cols))


def test_error_stats_one_csv_per_run(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_out, "stats")
    res = verification.error_by_lead(spark, folder, out=out)
    runs = [d for d in os.listdir(out) if d.startswith("run_name=")]
    assert len(runs) == res.select("run_name").distinct().count()
    for d in runs:
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]) == 1


def test_text_reader_matches_stored_lines(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "tec_obs_lines.parquet"))
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    txt = os.path.join(tmp_out, "txt")
    os.makedirs(txt)
    for name, ls in by_file.items():
        with open(os.path.join(txt, name), "w", newline="") as fh:
            fh.write("\n".join(ls) + "\n")
    read = read_observation_text(spark, txt)
    got = rows_of_spark(parse_observations(read).drop("line_no"))
    want = rows_of_spark(parse_observations(lines).drop("line_no"))
    assert got == want


def test_npy_arrays_round_trip(spark, tmp_out):
    import datetime as dt

    from gridcast.sources.arrays import read_array_files, write_npy_frames

    t = dt.datetime(2015, 3, 1, 12, 5)
    frames = spark.createDataFrame([(t, [1.0, None, 3.0, 4.0, 5.0, 6.0])], "ts timestamp, values array<double>")
    write_npy_frames(frames, os.path.join(tmp_out, "f"), n_lat=2, n_lon=3, kind="pred")
    r = read_array_files(spark, tmp_out).collect()[0]
    assert r["ts"] == t and r["kind"] == "pred" and r["shape"] == [2, 3]
    assert r["values"] == [1.0, None, 3.0, 4.0, 5.0, 6.0]
    assert r["path"].endswith("20150301/20150301.1205_pred.npy")
