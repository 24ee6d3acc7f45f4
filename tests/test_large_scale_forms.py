"""Forms of reports and readers that spread over a cluster, against their plain definitions."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions import quantiles
from gridcast.operators import reports, runs, verify
from gridcast.operators import scorecards as cards
from gridcast.plans import inputs, prepare, scorecards, training, verification
from gridcast.sources.arrays import read_array_files, write_npy_frames
from gridcast.sources.forecasts import RAW_FORECAST_SCHEMA, ingest_forecasts
from gridcast.sources.tables import dealt, join_dealt, write_partitioned


@pytest.mark.parametrize("spread", [0.002, 0.2, 5.0])
def test_density_equals_the_direct_sum(spark, spread):
    rng = np.random.default_rng(1)
    values = np.abs(np.concatenate([rng.normal(0.4, spread, 2000), [0.0, 1.0, 7.5]]))
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 0.5), ("b", None)], "run_name string, rel_err double")
    found = verify.error_density(rows).orderBy("j").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    direct = np.exp(-0.5 * ((np.arange(100) / 99)[:, None] - values) ** 2 / h**2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert [r["j"] for r in found] == list(range(100))
    assert np.allclose([r["density"] for r in found], direct, rtol=0, atol=1e-9 / h)


def test_stored_sketches_answer_for_any_period(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.01")
    path = os.path.join(tmp_out, "sketches")
    whole = verification.error_quantiles_approx(spark, folder, path)
    days = [r["day"] for r in spark.read.parquet(path).select("day").distinct().orderBy("day").collect()]
    part = verification.stored_error_quantiles(spark, path, str(days[0]), str(days[0]))
    rows = verification.inputs.kept_rows(spark, folder).where(F.to_date("valid_ts") == F.lit(days[0]))
    values = {(r["run_name"], r["pred_minute"]): sorted(r["x"]) for r in rows.groupBy("run_name", "pred_minute").agg(F.collect_list("rel_err").alias("x")).collect()}
    assert len(days) > 1 and whole.agg(F.sum("n")).first()[0] > sum(map(len, values.values()))
    assert part.count() == len(values)
    for r in part.collect():
        x = values[r["run_name"], r["pred_minute"]]
        assert r["n"] == len(x)
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            low, high = np.searchsorted(x, r[name], "left") + 1, np.searchsorted(x, r[name], "right")
            assert low - 0.01 * len(x) - 1 <= math.ceil(p * len(x)) <= high + 0.01 * len(x) + 1


def test_sketches_of_a_period_without_scored_rows(spark, tmp_out):
    rows = spark.createDataFrame([], "run_name string, pred_minute int, valid_ts timestamp, rel_err double")
    path = os.path.join(tmp_out, "sketches")
    write_partitioned(verify.error_sketches(rows, ["run_name", "pred_minute"]), path, ["day"])
    found = verification.stored_error_quantiles(spark, path, "2015-03-01")
    assert found.columns == ["run_name", "pred_minute", "p10", "p50", "p90", "n"] and found.count() == 0


def test_movie_maps_are_never_broadcast(spark, tmp_out, capsys):
    lines = [("tec-medFilt-20150301.txt", i, f"20150301 {5 * i} 45.00 292.00 {i + 1}.5 1.00 2.00") for i in range(3)]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(os.path.join(tmp_out, "tec_obs_lines.parquet"))
    movie = prepare.movie_frames(spark, tmp_out)
    capsys.readouterr()
    movie.explain()
    plan = capsys.readouterr().out.splitlines()
    smoothing = next(i for i, x in enumerate(plan) if "MapInArrow" in x)
    above, depth = [], len(plan[smoothing])
    for x in reversed(plan[: smoothing + 1]):
        if (at := len(x) - len(x.lstrip(" :+-"))) < depth:
            above, depth = [*above, x], at
    assert len(above) > 3 and not any("BroadcastExchange" in x for x in above)
    assert [r["frame_no"] for r in movie.orderBy("ts").collect()] == [0, 1, 2]


def test_parts_have_a_fixed_size_whatever_the_table(spark):
    for n in (0, 50_000, 200_000):
        parts = dealt(spark.range(n), "id", part_rows=10_000).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in parts) == n and all(r["count"] < 12_000 for r in parts)


@pytest.mark.parametrize("job", [ingest_forecasts, runs.validate_forecasts])
def test_forecasts_are_dealt_before_they_are_grouped(spark, capsys, job):
    job(spark.createDataFrame([], RAW_FORECAST_SCHEMA)).explain()
    first_steps = capsys.readouterr().out.rsplit("Exchange", 1)
    assert len(first_steps) == 2 and "Aggregate" not in first_steps[1]


def test_a_day_of_arrays_opens_no_other_day(spark, tmp_out):
    noon = dt.datetime(2015, 3, 1, 12)
    frames = spark.createDataFrame([(noon + dt.timedelta(hours=12 * i), [float(i)] * 4) for i in range(6)], "ts timestamp, values array<double>")
    write_npy_frames(frames, tmp_out, 2, 2)
    with open(os.path.join(tmp_out, "20150301", "20150301.0000.npy"), "wb") as out:
        out.write(b"not an array")  # made up: reading this day would fail
    day = dt.datetime(2015, 3, 2, 6)
    found = read_array_files(spark, tmp_out, day, day + dt.timedelta(hours=17)).collect()
    assert [(r["ts"], r["values"]) for r in found] == [(dt.datetime(2015, 3, 2, 12), [2.0] * 4)]
    assert read_array_files(spark, tmp_out, dt.datetime(2016, 1, 1)).count() == 0


def test_quantiles_over_many_ranges_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "RANGE_VALUES", 40)
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=300), "b": np.repeat([1.0, 2.0], 50), "c": np.array([5.0]), "d": rng.normal(size=2)}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    found = {r["g"]: r for r in quantiles.exact_quantiles(rows, ["g"], "v", {"low": 0.1, "mid": 0.5, "top": 1.0}).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g]["_n"] == len(values)
        assert [found[g][c] for c in ("low", "mid", "top")] == pytest.approx(list(np.quantile(values, [0.1, 0.5, 1.0])))


def test_baseline_gathers_only_forecasts_that_have_a_truth(spark, data_dir, monkeypatch):
    folder, plain, seen = os.path.join(data_dir, "sf0.001"), verify.persistence_baseline, []

    def watched(forecasts, cells):
        seen.append(forecasts.count())
        return plain(forecasts, cells)

    monkeypatch.setattr(verify, "persistence_baseline", watched)
    found = inputs.baseline(spark, folder)
    forecasts, cells = inputs.fused_forecasts(spark, folder), inputs.clean_cells(spark, folder)
    expected = plain(forecasts, cells)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
    assert seen == [verify.align_forecast_truth(forecasts, cells).count()] and seen[0] < forecasts.count()


def test_join_in_parts_equals_the_plain_join(spark):
    left = [("a", 0.0, 1), ("a", -0.0, 2), ("b", 1.5, 3), (None, 1.5, 4), ("c", math.nan, 5)]
    right = [("a", 0.0, 10), ("b", 1.5, 20), ("b", 1.5, 21), (None, 1.5, 30), ("c", math.nan, 40)]
    a, b = spark.createDataFrame(left, "k string, x double, v int"), spark.createDataFrame(right, "k string, x double, w int")
    for how in ("inner", "left"):
        found = join_dealt(a, b, ["k", "x"], how, parts=3).select("v", "w").collect()
        assert sorted(map(str, found)) == sorted(map(str, a.join(b, ["k", "x"], how).select("v", "w").collect()))


def _files_by_day(path):
    return {len(glob.glob(os.path.join(day, "*.parquet"))) for day in glob.glob(os.path.join(path, "**", "day=*"), recursive=True)}


def test_each_day_is_written_by_one_task(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scorecards.blend_runs(spark, folder, os.path.join(tmp_out, "blend"))
        training.score_samples(spark, folder, root=tmp_out, epochs=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _files_by_day(os.path.join(tmp_out, "blend")) == _files_by_day(os.path.join(tmp_out, "forecasts")) == {1}


def _largest_share(spark, make):
    """The largest part of what `make` returns, as a share of all rows, when Spark may merge parts and not broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in make().groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return max(sizes) / sum(sizes)


def _made_up_rows(spark, **columns):
    """50,000 made-up rows, one per second and cell, with the given columns."""
    at = F.timestamp_seconds(F.col("id") + 1_425_168_000)
    return spark.range(50_000).select(F.concat(F.lit("a"), F.col("id") % 2).alias("run_name"), at.alias("valid_ts"), (F.col("id") % 60 + 12.0).alias("lat"), (F.col("id") % 60 - 110.0).alias("lon"), *[F.lit(v).alias(c) for c, v in columns.items()])


def test_forecasts_meet_their_baseline_in_parts_of_a_fixed_size(spark):
    kept = _made_up_rows(spark, rel_err=0.5)
    baseline = _made_up_rows(spark, baseline=1.0, abs_err=1.0, rel_err=0.1)
    assert _largest_share(spark, lambda: cards.paired_rows(kept, baseline)) < 0.7
    seen = _made_up_rows(spark, value=2.0).withColumnRenamed("valid_ts", "ts")
    assert _largest_share(spark, lambda: verify.persistence_baseline(kept, seen, lag_hours=1)) < 0.7


def test_a_report_sends_no_rows_around_to_learn_the_storm_level(spark, capsys):
    paired = _made_up_rows(spark, rel_err=0.5, base_rel_err=0.1, pred_minute=0)
    levels = spark.createDataFrame([(dt.datetime(2015, 3, 1), -10.0)], "ts timestamp, level double")
    monkey, reports.skill_table = reports.skill_table, lambda rows, keys: rows.withColumns(dict.fromkeys(("model_err", "base_err", "skill", "n"), F.lit(0)))
    try:
        capsys.readouterr()
        reports.verification_report(paired, levels).explain()
    finally:
        reports.skill_table = monkey
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_the_baseline_replaces_forecasts_in_parts_of_a_fixed_size(spark):
    aligned = _made_up_rows(spark, pred=3.0, truth=2.0, abs_err=1.0, rel_err=0.5)
    assert _largest_share(spark, lambda: verify.with_baseline(aligned, _made_up_rows(spark, baseline=1.0))) < 0.7


def test_equal_values_are_counted_in_parts_of_a_fixed_size(spark, monkeypatch):
    stored, plain = [], quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", lambda df: stored.append(plain(df)) or stored[-1])
    values = spark.range(50_000).select(F.concat(F.lit("a"), F.col("id") % 1).alias("g"), F.col("id").cast("double").alias("v"))
    [found] = quantiles.exact_quantiles(values, ["g"], "v", {"mid": 0.5}).collect()
    assert found["mid"] == 24_999.5 and _largest_share(spark, lambda: stored[0]) < 0.7


def test_storms_are_found_without_sending_rows_around(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(cards, "skill_table", lambda rows, keys, *extra: seen.append(rows) or rows.select(*keys, *[F.lit(1.0).alias(c) for c in ("min_level", "model_err", "base_err", "skill", "n")]))
    start = dt.datetime(2015, 3, 1, 2)
    storms = spark.createDataFrame([(start, start + dt.timedelta(hours=2), start, -80.0)], "storm_start timestamp, storm_end timestamp, min_ts timestamp, min_level double")
    paired = _made_up_rows(spark, rel_err=0.5).repartition(5)
    assert _largest_share(spark, lambda: cards.storm_scorecard(paired, storms) and seen[0]) < 0.4
    assert {(r["phase"], r["count"]) for r in seen[0].groupBy("phase").count().collect()} == {("main", 3600), ("recovery", 7200)}
