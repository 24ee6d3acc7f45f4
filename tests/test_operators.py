"""Hand-worked cases for the operators, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.grid import grid_col, grid_row, wrap_longitude
from gridcast.functions.quantiles import exact_quantiles
from gridcast.functions.time import observation_time
from gridcast.operators import activity, frames, masks, stencils, verify
from gridcast.sources.observations import classify_lines
from gridcast.specs import GridSpec

T0 = dt.datetime(2015, 3, 1, 12, 0)
CELLS = "ts timestamp, lat double, lon double, value double"


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_observation_time(spark):
    df = spark.createDataFrame([(20150101, t) for t in (0, 5, 10, 230, 2355)], "d int, t int")
    got = [r[0] for r in df.select(observation_time(F.col("d"), F.col("t"))).collect()]
    assert [x.strftime("%H:%M") for x in got] == ["00:00", "00:05", "00:10", "02:30", "23:55"]


def test_wrap_longitude_and_grid_index(spark):
    df = spark.createDataFrame([(180.0,), (182.0,), (250.0,), (360.0,)], "x double")
    assert [r[0] for r in df.select(wrap_longitude(F.col("x"))).collect()] == [180.0, -178.0, -110.0, 0.0]
    pts = spark.createDataFrame([(15.0, -110.0), (45.0, 0.0), (89.0, 34.0)], "lat double, lon double")
    got = [tuple(r) for r in pts.select(grid_row(F.col("lat")), grid_col(F.col("lon"))).collect()]
    assert got == [(0, 0), (30, 55), (74, 72)]


def test_line_classification(spark):
    # Made-up raw lines covering each rejection reason.
    lines = [
        ("tec-medFilt-20150101.txt", 1, "20150101    5  45.00  290.00   4.50  1.00  2.00\r"),
        ("tec-medFilt-20150101.txt", 2, "20150101\t1230  45.00  360.00    NaN  1.00  2.00"),
        ("tec-medFilt-20150101.txt", 3, "   \t\r"),
        ("tec-medFilt-20150101.txt", 4, "20150101 1155  45."),
        ("tec-medFilt-20150101.txt", 5, "20150101 1155 45.00 290.00 4.5x 1.00 2.00"),
        ("tec-medFilt-20150101.txt", 6, "20150230 1155 45.00 290.00 4.5 1.00 2.00"),
        ("tec-medFilt-20150101.txt", 7, "20150101 2400 45.00 290.00 4.5 1.00 2.00"),
        ("tec-medFilt-20150101.txt", 8, "20150101 1260 45.00 290.00 4.5 1.00 2.00"),
        ("tec-medFilt-20150101.txt", 9, "20150101 1155 45.00 290.00 nan 1.00 nan"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    assert got[1]["reason"] is None and got[1]["ts"] == dt.datetime(2015, 1, 1, 0, 5) and got[1]["lon"] == -70.0
    assert got[2]["reason"] is None and got[2]["value"] is None and got[2]["lon"] == 0.0
    assert [got[i]["reason"] for i in range(3, 10)] == [
        "blank", "field_count", "not_numeric", "bad_time", "bad_time", "bad_time", "not_numeric"
    ]


def test_snap_forecast(spark):
    df = spark.createDataFrame([(-0.7,), (-0.5,), (-0.2,), (3.0,)], "p double")
    assert [r[0] for r in df.select(verify.snap_value(F.col("p"))).collect()] == [-1.0, -1.0, 0.0, 3.0]


def test_region_weights_default_rules(spark):
    w = masks.region_weights(spark)
    assert w.count() == 5475
    got = {r["lat"]: r["weight"] for r in w.where(F.col("lon") == -110.0).collect()}
    assert [got[x] for x in (44.0, 45.0, 70.0, 71.0, 80.0)] == [1.0, 2.0, 2.0, 1.0, 2.0]


def test_catalog_covers_whole_days(spark):
    cells = spark.createDataFrame([(dt.datetime(2015, 3, 1, 6, 0), 45.0, -70.0, 1.0)], "ts timestamp, lat double, lon double, value double")
    cat = frames.frame_catalog(cells)
    assert cat.count() == 288
    assert cat.where("present").count() == 1


def test_activity_bands(spark):
    df = spark.createDataFrame([(x,) for x in (20.0, -20.0, -21.0, -50.0, -100.0, -101.0)], "level double")
    lo, hi = activity.band_of(F.col("level"))
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [(None, None), (-20, 20), (-50, -20), (-50, -20), (-100, -50), (-500, -100)]


def test_median_filter_edges(spark):
    g = GridSpec(lat_min=0, lat_step=1, n_lat=3, lon_min=0, lon_step=1, n_lon=3)
    f = spark.createDataFrame([(T0, [1.0] * 9)], "ts timestamp, values array<double>")
    out = stencils.median_filter(f, 3, g).collect()[0]["values"]
    assert out == [0.0, 1.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0]


def test_convolve_box_kernel(spark):
    g = GridSpec(lat_min=0, lat_step=1, n_lat=3, lon_min=0, lon_step=1, n_lon=3)
    f = spark.createDataFrame([(T0, [1.0] * 9)], "ts timestamp, values array<double>")
    out = stencils.convolve_grid(f, 3, [[1.0] * 3] * 3, 0.5, g).collect()[0]["values"]
    assert out[4] == 9.5 and out[0] == 4.5


def test_frame_fill_chains_forward(spark):
    g = GridSpec(lat_min=0, lat_step=1, n_lat=1, lon_min=0, lon_step=1, n_lon=1)
    day = dt.datetime(2015, 3, 1)
    cells = spark.createDataFrame(
        [(day + dt.timedelta(minutes=25), 0.0, 0.0, 1.0), (day + dt.timedelta(minutes=55), 0.0, 0.0, 2.0)],
        "ts timestamp, lat double, lon double, value double",
    )
    out = {r["ts"]: r for r in frames.prepare_frames(cells, g).collect()}
    first12 = [out.get(day + dt.timedelta(minutes=5 * i)) for i in range(12)]
    vals = [None if r is None else r["values"][0] for r in first12]
    assert vals == [None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0]
    assert out[day + dt.timedelta(minutes=10)]["source_ts"] == day + dt.timedelta(minutes=25)
    assert len(out) == 288 - 2


def test_coverage_mask_cutoff(spark):
    rows = []
    for lon, n in ((-110.0, 10), (-108.0, 8), (-106.0, 7)):
        rows += [(minutes(5 * i), 15.0, lon, 1.0) for i in range(n)]
    cells = spark.createDataFrame(rows, "ts timestamp, lat double, lon double, value double")
    m = {(r["lat"], r["lon"]): r["mask"] for r in masks.coverage_mask(masks.cell_coverage(cells)).collect()}
    assert [m[(15.0, x)] for x in (-110.0, -108.0, -106.0, -104.0)] == [1.0, 1.0, 0.0, 0.0]


def test_error_statistics_filters(spark):
    pairs = [(10.0, 11.0), (10.0, 13.0), (10.0, 10.0), (0.0, 5.0), (-1.0, 5.0)]
    rows = [("r", T0, 1, minutes(10), 45.0 + i, -70.0, p, t) for i, (t, p) in enumerate(pairs)]
    a = spark.createDataFrame(rows, "run_name string, origin timestamp, lead int, valid_ts timestamp, lat double, lon double, pred double, truth double")
    a = a.withColumn("abs_err", F.abs(F.col("pred") - F.col("truth"))).withColumn(
        "rel_err", F.try_divide(F.col("abs_err"), F.abs(F.col("truth"))))
    m = spark.createDataFrame([(45.0 + i, -70.0, 1.0) for i in range(5)], "lat double, lon double, mask double")
    r = verify.error_by_lead(a, m, None).collect()[0]
    assert r["n"] == 2 and r["pred_minute"] == 0
    assert r["mean_rel_err"] == pytest.approx(0.2) and r["std_rel_err"] == pytest.approx(0.141421, abs=1e-6)


def test_exact_quantiles_linear(spark):
    d = spark.createDataFrame([("a", x) for x in (1.0, 2.0, 4.0, 10.0)], "k string, x double")
    r = exact_quantiles(d, ["k"], "x", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()[0]
    assert (r["p10"], r["p50"], r["p90"]) == pytest.approx((1.3, 3.0, 8.2))


def test_histogram_last_bin_closed(spark):
    d = spark.createDataFrame([("r", x) for x in (0.005, 0.5, 1.0, 2.0)], "run_name string, rel_err double")
    h = {r["bin"]: r["share"] for r in verify.histogram_shares(d, ["run_name"]).collect()}
    assert len(h) == 99 and h[1] == h[50] == h[99] == 0.25 and sum(h.values()) == pytest.approx(0.75)


def test_weighted_loss_not_divided_by_weights(spark):
    f = spark.createDataFrame(
        [("r", T0, 1, 0.0, 0.0, minutes(10), 1.0), ("r", T0, 1, 0.0, 1.0, minutes(10), 2.0),
         ("r", T0, 2, 0.0, 0.0, minutes(20), 3.0), ("r", T0, 2, 0.0, 1.0, minutes(20), 0.0)],
        "run_name string, origin timestamp, lead int, lat double, lon double, valid_ts timestamp, pred double",
    )
    cells = spark.createDataFrame([(minutes(m), 0.0, x, 0.0) for m in (10, 20) for x in (0.0, 1.0)], CELLS)
    w = spark.createDataFrame([(0.0, 0.0, 1.0), (0.0, 1.0, 2.0)], "lat double, lon double, weight double")
    r = verify.weighted_loss(f, cells, frames.slot_sources(cells), w).collect()[0]
    assert r["loss"] == 9.0 and r["n_leads"] == 2
    # without the second time its slot holds the first frame; an unobserved cell is -1
    part = cells.where(F.col("ts") == minutes(10)).where("lon = 0")
    r = verify.weighted_loss(f, part, frames.slot_sources(part), w).collect()[0]
    assert r["loss"] == (1 + 2 * 9 + 9 + 2 * 1) / 2 and r["n_leads"] == 2


def test_compared_forecasts_use_filled_slots_and_skip_missing_cells(spark):
    day = dt.timedelta(days=1)
    f = spark.createDataFrame(
        [("r", T0 + day, 1, 0.0, 0.0, minutes(10) + day, 3.0), ("r", T0 + day, 1, 0.0, 1.0, minutes(10) + day, 3.0)],
        "run_name string, origin timestamp, lead int, lat double, lon double, valid_ts timestamp, pred double",
    )
    # the valid time itself has no frame: it holds the one five minutes earlier
    cells = spark.createDataFrame([(minutes(10), 0.0, 0.0, 1.0), (minutes(10), 0.0, 1.0, 5.0), (minutes(5) + day, 0.0, 0.0, 2.0)], CELLS)
    found = {r["lon"]: r for r in verify.compare_forecasts(f, cells, frames.slot_sources(cells)).collect()}
    assert (found[0.0]["truth"], found[0.0]["baseline"], found[0.0]["model_rel_err"], found[0.0]["base_rel_err"]) == (2.0, 1.0, 0.5, 0.5)
    assert (found[1.0]["truth"], found[1.0]["baseline"], found[1.0]["model_rel_err"]) == (None, 5.0, None)


@pytest.mark.parametrize("transpose,flip_rows,flip_cols", [
    (False, False, False), (True, False, False), (False, True, False), (False, False, True), (True, True, True),
])
def test_reorient_frames_matches_numpy(spark, transpose, flip_rows, flip_cols):
    import numpy as np

    g = GridSpec(n_lat=3, n_lon=4)
    a = np.arange(12, dtype=float).reshape(3, 4)
    b = -a
    b[1, 2] = np.nan
    df = spark.createDataFrame(
        [(T0, [float(x) for x in a.ravel()]), (minutes(5), [None if np.isnan(x) else float(x) for x in b.ravel()])],
        "ts timestamp, values array<double>",
    )
    got = {r["ts"]: r for r in frames.reorient_frames(df, transpose, flip_rows, flip_cols, g).collect()}
    for ts, m in ((T0, a), (minutes(5), b)):
        e = m[::-1] if flip_rows else m
        e = e[:, ::-1] if flip_cols else e
        e = e.T if transpose else e
        r = got[ts]
        assert (r["n_rows"], r["n_cols"]) == e.shape
        assert [None if np.isnan(x) else x for x in e.ravel()] == list(r["values"])


def test_ordered_series_skips_first_times_per_series(spark):
    rows = [("a", minutes(5 * k), float(k)) for k in range(6)]
    rows += [("a", minutes(10), 99.0)]  # a repeated time counts once
    rows += [("a", None, 7.0)]  # a row without a time is dropped
    rows += [("b", minutes(5 * k), float(k)) for k in range(2)]  # shorter than the skip
    df = spark.createDataFrame(rows, "run string, ts timestamp, v double")
    got = [(r["run"], r["ts"]) for r in frames.ordered_series(df, "ts", 3, ("run",)).collect()]
    assert got == [("a", minutes(15)), ("a", minutes(20)), ("a", minutes(25))]
    one = frames.ordered_series(df.where("run = 'a'"), "ts", 2)
    assert [r["ts"] for r in one.collect()] == [minutes(10), minutes(10), minutes(15), minutes(20), minutes(25)]
    assert frames.ordered_series(df.where("run = 'b'"), "ts", 2).count() == 0
    assert frames.ordered_series(df, "ts", 0, ("run",)).count() == len(rows)


def test_exact_quantiles_of_a_dominant_group_with_ties(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    big = rng.gamma(2.0, 0.3, 20000)
    big[:3000] = 0.25  # a heavy tie near the median
    small = np.array([1.0, 2.0, 2.0, 5.0])
    rows = [("big", float(x)) for x in big] + [("small", float(x)) for x in small] + [("big", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "x", probs).collect()}
    for k, arr in (("big", big), ("small", small)):
        for name, p in probs.items():
            assert got[k][name] == pytest.approx(float(np.quantile(arr, p)), abs=1e-12)
        assert got[k]["_n"] == arr.size


def test_long_gap_fill_is_the_same_in_chunks(spark):
    g = GridSpec(lat_min=0, lat_step=1, n_lat=1, lon_min=0, lon_step=2, n_lon=2)
    day = dt.datetime(2015, 3, 1)
    # one observed frame early on day 1 and one on day 3: it fills almost two days alone
    cells = spark.createDataFrame(
        [(day + dt.timedelta(minutes=10), 0.0, 0.0, 1.0), (day + dt.timedelta(minutes=10), 0.0, 2.0, None),
         (day + dt.timedelta(days=2, minutes=30), 0.0, 2.0, 5.0)],
        "ts timestamp, lat double, lon double, value double",
    )

    def rows(chunk):
        return sorted((r["ts"], r["source_ts"], r["filled"], tuple(r["values"]))
                      for r in frames.prepare_frames(cells, g, chunk_slots=chunk).collect())

    whole = rows(10**6)
    assert rows(7) == whole and rows(288) == whole
    assert len(whole) == 3 * 288  # the two slots before the first frame take it by look-ahead
    late = [r for r in whole if r[0] == day + dt.timedelta(days=1, hours=23)][0]
    assert late[1] == day + dt.timedelta(minutes=10) and late[2] and late[3] == (1.0, -1.0)


def test_overlong_times_are_bad_lines(spark):
    from gridcast.sources.observations import quarantine_bad_lines

    line = "20150301 99999999999999999999 40 250 5.0 1 2"  # made up for the test
    rows = spark.createDataFrame([("tec-medFilt-20150301.txt", 1, line)], "file_name string, line_no int, line string")
    assert [r["reason"] for r in quarantine_bad_lines(rows).collect()] == ["bad_time"]


def test_histogram_bins_include_their_left_edge(spark):
    from gridcast.operators.verify import histogram_shares

    edges = [27 / 99, 54 / 99, 59 / 99]
    rows = spark.createDataFrame([("r", e) for e in edges], "run_name string, rel_err double")
    found = histogram_shares(rows, ["run_name"]).where("share > 0").collect()
    assert sorted(r["bin"] for r in found) == [28, 55, 60]


def test_lead_labels_start_at_a_time_that_the_run_has(spark):
    # 12:10 is absent, so counting begins at 13:10
    rows = [("r_otec6", minutes(m), 0.0, 0.0, T0) for m in (0, 20, 70, 80, 130)] + [("s_otec6", minutes(20), 0.0, 0.0, T0)]
    df = spark.createDataFrame(rows, "run_name string, valid_ts timestamp, lat double, lon double, origin timestamp")
    found = sorted((r["valid_ts"], r["pred_minute"]) for r in verify.lead_minutes(df).collect())
    assert found == [(minutes(70), 0), (minutes(80), 10), (minutes(130), 0)]
