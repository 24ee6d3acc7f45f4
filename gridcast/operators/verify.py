"""Verification: forecasts against observed truth and the previous-day persistence baseline.

Error statistics follow these conventions throughout:
``abs_err = |pred - truth|`` and ``rel_err = abs_err / |truth|`` (null when truth is 0);
medians of even counts average the middle two; ``std`` is the sample deviation unless
named population.  Medians over groups that grow with the data (a run and lead, a run and
cell) use :func:`gridcast.functions.quantiles.exact_quantiles`, which never gathers a group
into one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.functions.runs import run_int_token
from gridcast.functions.time import ts_lit
from gridcast.operators.frames import with_filled_value
from gridcast.operators.masks import apply_mask
from gridcast.session import materialize
from gridcast.sources.tables import join_dealt, parts_of
from gridcast.specs import DEFAULT_TIME, TimeSpec


def _errors(df: DataFrame, pred: str, truth: str) -> DataFrame:
    abs_err = F.abs(F.col(pred) - F.col(truth))
    return df.withColumn("abs_err", abs_err).withColumn("rel_err", F.try_divide(abs_err, F.abs(F.col(truth))))


def truth_cells(cells: DataFrame) -> DataFrame:
    """Clean cells with a value, keyed the way forecasts are: (valid_ts, lat, lon, truth)."""
    return cells.where(F.col("value").isNotNull()).select(
        F.col("ts").alias("valid_ts"), "lat", "lon", F.col("value").alias("truth")
    )


def align_forecast_truth(forecasts: DataFrame, cells: DataFrame) -> DataFrame:
    """Each forecast cell beside the observed value at its valid time; forecasts drive the
    inner join, so cells nobody forecast never leave the scan side's shuffle."""
    j = forecasts.join(truth_cells(cells), ["valid_ts", "lat", "lon"])
    j = _errors(j, "pred", "truth")
    return j.select(
        "run_name", "origin", "lead", "valid_ts", "lat", "lon", "pred", "truth", "abs_err", "rel_err"
    )


def persistence_baseline(forecasts: DataFrame, cells: DataFrame, lag_hours: int = 24) -> DataFrame:
    """The observation `lag_hours` earlier as the forecast, at the times and cells each run
    forecast.  The lag is by time (a shifted join key), so gaps are never bridged."""
    at, parts = ["valid_ts", "lat", "lon"], parts_of(forecasts)
    keys = forecasts.select("run_name", *at).repartition(parts, *at).distinct()
    t = truth_cells(cells)
    p = cells.where(F.col("value").isNotNull()).select(
        F.timestamp_seconds(F.unix_seconds("ts") + lag_hours * 3600).alias("valid_ts"),
        "lat",
        "lon",
        F.col("value").alias("baseline"),
    )
    j = join_dealt(keys, join_dealt(t, p, at), at, parts=parts)
    j = _errors(j, "baseline", "truth")
    return j.select("run_name", "valid_ts", "lat", "lon", "baseline", "truth", "abs_err", "rel_err")


def run_band_bounds(forecasts: DataFrame, band: int = 10) -> DataFrame:
    """Per run, band edges from its forecast latitudes: band * round(min / band) and
    band * round(max / band), rounding half to even."""
    return forecasts.groupBy("run_name").agg(
        (F.bround(F.min("lat") / band) * band).alias("band_lo_edge"),
        (F.bround(F.max("lat") / band) * band).alias("band_hi_edge"),
    )


def in_bands(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows with lo < lat <= hi of their run (bounds has one row per run: broadcast)."""
    j = df.join(F.broadcast(bounds), "run_name")
    return j.where((F.col("lat") > F.col("band_lo_edge")) & (F.col("lat") <= F.col("band_hi_edge"))).drop(
        "band_lo_edge", "band_hi_edge"
    )


def scored_rows(
    aligned: DataFrame,
    mask: DataFrame,
    bounds: DataFrame | None,
    pred: str = "pred",
    time: TimeSpec = DEFAULT_TIME,
) -> DataFrame:
    """The rows the error-by-lead statistics use: well-observed cells (mask 1), pred and
    truth non-negative, inside the run's latitude bands (skipped when `bounds` is None),
    and a non-zero error against a positive truth.  Adds ``pred_minute`` = (lead - 1) steps."""
    r = apply_mask(aligned, mask, "drop")
    r = r.where((F.col(pred) >= 0) & (F.col("truth") >= 0))
    if bounds is not None:
        r = in_bands(r, bounds)
    r = r.where((F.col("abs_err") > 0) & (F.col("truth") > 0))
    return r.withColumn("pred_minute", ((F.col("lead") - 1) * time.lead_minutes).cast("int"))


def with_baseline(aligned: DataFrame, baseline: DataFrame) -> DataFrame:
    """Aligned rows with the forecast replaced by the persistence baseline of the same run,
    valid time and cell; rows without a baseline drop out."""
    b = baseline.select("run_name", "valid_ts", "lat", "lon", "baseline")
    j = join_dealt(aligned.drop("pred", "abs_err", "rel_err"), b, ["run_name", "valid_ts", "lat", "lon"])
    j = _errors(j, "baseline", "truth")
    return j.withColumnRenamed("baseline", "pred")


def lead_stats(rows: DataFrame, keys: Sequence[str], stat: str = "median", value: str = "rel_err",
               names: tuple[str, str] = ("mean_rel_err", "std_rel_err")) -> DataFrame:
    """Per group: `stat` of `value`, its sample deviation and the row count ``n``."""
    keys = list(keys)
    base = rows.groupBy(*keys).agg(F.stddev_samp(value).alias(names[1]), F.count("*").alias("n"))
    if stat == "mean":
        central = rows.groupBy(*keys).agg(F.avg(value).alias(names[0]))
    elif stat == "median":
        central = exact_quantiles(rows, keys, value, {names[0]: 0.5}).drop("_n")
    else:
        raise ValueError("stat must be 'median' or 'mean'")
    return base.join(central, keys, "left").select(*keys, names[0], names[1], "n")


def error_by_lead(aligned, mask, bounds, stat: str = "median", time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Per run and lead minute: the stat (median by default, in a column named
    ``mean_rel_err``), sample deviation and count of relative error."""
    rows = scored_rows(aligned, mask, bounds, time=time)
    return lead_stats(rows, ["run_name", "pred_minute"], stat)


def histogram_shares(
    rows: DataFrame, keys: Sequence[str], value: str = "rel_err", n_bins: int = 99, report: str = "edge"
) -> DataFrame:
    """Shares of rows in `n_bins` equal bins on [0, 1] (the last bin closed), divided by
    all rows of the group, those beyond 1 included.  Every bin appears, empty ones with 0.
    ``report`` 'edge' adds the right edge, 'centre' the bin centre."""
    keys = list(keys)
    v = F.col(value)
    guess = F.floor(v * n_bins)  # rounding can put it one bin beside, so the edges decide
    below = guess + (v >= (guess + 1) / n_bins).cast("int") - (v < guess / n_bins).cast("int")
    b = F.when((v >= 0) & (v < 1), below.cast("int") + 1).when(v == 1, F.lit(n_bins))
    counts = rows.withColumn("bin", b).groupBy(*keys, "bin").agg(F.count("*").alias("_c"))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_N"))
    spine = totals.select(*keys, "_N", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    j = spine.join(counts.where(F.col("bin").isNotNull()), keys + ["bin"], "left")
    pos = F.col("bin") / n_bins if report == "edge" else (F.col("bin") - 0.5) / n_bins
    name = "edge" if report == "edge" else "centre"
    return j.select(*keys, "bin", pos.alias(name), (F.coalesce("_c", F.lit(0)) / F.col("_N")).alias("share"))


def error_quantiles(rows: DataFrame, keys: Sequence[str] = ("run_name",)) -> DataFrame:
    """10th, 50th and 90th percentiles of relative ('rel') and absolute ('abs') error."""
    keys = list(keys)
    stacked = rows.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("rel").alias("measure"), F.col("rel_err").alias("_x")),
                F.struct(F.lit("abs").alias("measure"), F.col("abs_err").alias("_x")),
            )
        ),
    )
    q = exact_quantiles(stacked, keys + ["measure"], "_x", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return q.select(*keys, "measure", "p10", "p50", "p90", F.col("_n").alias("n"))


def error_sketches(rows: DataFrame, keys: Sequence[str], size: int = 2000) -> DataFrame:
    """Sketches of relative error per group and day of the valid time: (keys, day, sketch, n).

    A sketch has a fixed greatest size, and those of any days can be merged, so stored
    sketches answer for any period without the rows."""
    return rows.groupBy(*keys, F.to_date("valid_ts").alias("day")).agg(F.kll_sketch_agg_double("rel_err", size).alias("sketch"), F.count("*").alias("n"))


def sketched_quantiles(sketches: DataFrame, keys: Sequence[str], size: int = 2000) -> DataFrame:
    """10th, 50th and 90th percentiles per group from its days' sketches: (keys, p10, p50, p90,
    n).  Each is a value of the group; with the default size its rank is off by a quarter of
    a percent of n, and by more than 1 percent practically never."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", size).alias("_all"), F.sum("n").alias("n"))
    names = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return merged.select(*keys, *(F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(c) for c, p in names.items()), "n")


#: Terms of the series that stands for the rows of one box in a kernel density.
_TERMS = 16
#: Bandwidths beyond which a Gaussian kernel is 0 in double precision.
_REACH = 9


def error_density(rows: DataFrame, keys: Sequence[str] = ("run_name",), points: int = 100) -> DataFrame:
    """Gaussian kernel density of relative error at `points` points on [0, 1] with Scott's
    bandwidth h = s * n^(-1/5); groups need n >= 2 and s > 0.

    A fast Gauss transform: rows are put into boxes as wide as the bandwidth, and each adds
    a few terms of a series around its box's centre, in one aggregation that combines
    map-side.  The points are then computed from the boxes alone.  The series is off by less than
    1e-10 of a kernel's peak."""
    keys = list(keys)
    st = rows.groupBy(*keys).agg(F.count("rel_err").alias("_n"), F.stddev_samp("rel_err").alias("_s"))
    st = materialize(st.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(*keys, "_n", (F.col("_s") * F.pow(F.col("_n"), -0.2)).alias("_h")))
    near = rows.select(*keys, "rel_err").join(st, keys).where(F.col("rel_err").between(-_REACH * F.col("_h"), 1 + _REACH * F.col("_h")))
    near = near.withColumn("_box", F.floor(F.col("rel_err") / F.col("_h"))).withColumn("_u", F.col("rel_err") / F.col("_h") - F.col("_box") - 0.5)
    terms = F.array(*[F.sum(F.exp(-0.5 * F.col("_u") * F.col("_u")) * F.pow("_u", F.lit(k))) / math.factorial(k) for k in range(_TERMS)])
    boxes = near.groupBy(*keys, "_n", "_h", "_box").agg(terms.alias("_terms"))

    centre, last = (F.col("_box") + 0.5) * F.col("_h"), points - 1
    low, high = (F.least(F.greatest(f((centre + way * _REACH * F.col("_h")) * last), F.lit(0)), F.lit(last)) for f, way in ((F.floor, -1), (F.ceil, 1)))
    met = boxes.withColumn("j", F.explode(F.sequence(low, high))).withColumn("_v", (F.col("j") / last - centre) / F.col("_h"))
    series = F.aggregate(F.reverse("_terms"), F.lit(0.0), lambda total, term: total * F.col("_v") + term)
    sums = met.groupBy(*keys, "j").agg(F.sum(F.exp(-0.5 * F.col("_v") * F.col("_v")) * series).alias("_k"))
    spine = st.withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    density = F.greatest(F.coalesce("_k", F.lit(0.0)), F.lit(0.0)) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return spine.join(sums, [*keys, "j"], "left").select(*keys, F.col("j").cast("int").alias("j"), (F.col("j") / last).alias("x"), density.alias("density"))


def error_by_frame(aligned: DataFrame) -> DataFrame:
    """Per run and valid time: mean, population deviation, min and max of both errors."""
    return aligned.groupBy("run_name", "valid_ts").agg(
        F.avg("abs_err").alias("abs_mean"),
        F.stddev_pop("abs_err").alias("abs_std"),
        F.min("abs_err").alias("abs_min"),
        F.max("abs_err").alias("abs_max"),
        F.avg("rel_err").alias("rel_mean"),
        F.stddev_pop("rel_err").alias("rel_std"),
        F.min("rel_err").alias("rel_min"),
        F.max("rel_err").alias("rel_max"),
        F.count("*").alias("n"),
    )


def group_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """Exact medians of several columns in one pass: columns are stacked, ranked together
    and pivoted back to one column per output name."""
    keys = list(keys)
    structs = [F.struct(F.lit(o).alias("_m"), F.col(c).cast("double").alias("_x")) for o, c in values.items()]
    stacked = df.select(*keys, F.inline(F.array(*structs)))
    q = exact_quantiles(stacked, keys + ["_m"], "_x", {"_med": 0.5})
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("_m") == o, F.col("_med"))).alias(o) for o in values])


def _stat_columns(df, keys, values: Mapping[str, str], stat: str) -> DataFrame:
    if stat == "mean":
        return df.groupBy(*keys).agg(*[F.avg(c).alias(o) for o, c in values.items()])
    if stat == "median":
        return group_medians(df, keys, values)
    raise ValueError("stat must be 'median' or 'mean'")


def error_by_cell(aligned: DataFrame, stat: str = "median") -> DataFrame:
    """Per run and cell over time: typical truth, forecast and errors, with the population
    deviation, minimum and maximum of absolute error and the row count."""
    keys = ["run_name", "lat", "lon"]
    central = _stat_columns(
        aligned, keys, {"truth_stat": "truth", "pred_stat": "pred", "abs_stat": "abs_err", "rel_stat": "rel_err"}, stat
    )
    spread = aligned.groupBy(*keys).agg(
        F.stddev_pop("abs_err").alias("abs_std"),
        F.min("abs_err").alias("abs_min"),
        F.max("abs_err").alias("abs_max"),
        F.count("*").alias("n"),
    )
    return spread.join(central, keys, "left").select(
        *keys, "truth_stat", "pred_stat", "abs_stat", "rel_stat", "abs_std", "abs_min", "abs_max", "n"
    )


def day_windows(length_hours: int = 1, gap_hours: int = 1) -> list[int]:
    """Start hours of time-of-day windows: every length + gap hours while start < 24 - length."""
    return list(range(0, 24 - length_hours, length_hours + gap_hours))


def window_start(ts: Column, starts: Sequence[int], length_hours: int = 1) -> Column:
    """The start hour a of the window with 60a < minute of day <= 60(a + length), or null."""
    m = F.hour(ts) * 60 + F.minute(ts)
    out = F.lit(None).cast("int")
    for a in reversed(list(starts)):
        out = F.when((m > 60 * a) & (m <= 60 * (a + length_hours)), F.lit(a)).otherwise(out)
    return out


def error_by_hour(
    aligned: DataFrame,
    baseline: DataFrame,
    mask: DataFrame,
    length_hours: int = 1,
    gap_hours: int = 1,
) -> DataFrame:
    """Median relative and absolute error per run, source ('model' or 'baseline'),
    time-of-day window and well-observed cell."""
    starts = day_windows(length_hours, gap_hours)
    cols = ["run_name", "valid_ts", "lat", "lon", "abs_err", "rel_err"]
    both = aligned.select(*cols, F.lit("model").alias("source")).unionByName(
        baseline.select(*cols, F.lit("baseline").alias("source"))
    )
    both = apply_mask(both, mask, "drop").withColumn("window_start", window_start(F.col("valid_ts"), starts, length_hours))
    both = both.where(F.col("window_start").isNotNull())
    keys = ["run_name", "source", "window_start", "lat", "lon"]
    med = group_medians(both, keys, {"median_rel_err": "rel_err", "median_abs_err": "abs_err"})
    n = both.groupBy(*keys).agg(F.count("*").alias("n"))
    return n.join(med, keys, "left").select(*keys, "median_rel_err", "median_abs_err", "n")


def skill_ratio(by_hour: DataFrame) -> DataFrame:
    """Baseline median relative error over the model's, per window and cell (> 1: model wins)."""
    keys = ["run_name", "window_start", "lat", "lon"]
    m = by_hour.where(F.col("source") == "model").select(*keys, F.col("median_rel_err").alias("model_err"))
    b = by_hour.where(F.col("source") == "baseline").select(*keys, F.col("median_rel_err").alias("base_err"))
    j = m.join(b, keys)
    return j.select(*keys, "model_err", "base_err", F.try_divide(F.col("base_err"), F.col("model_err")).alias("ratio"))


def band_series(aligned, mask, bounds, stat: str = "median", band: int = 10) -> DataFrame:
    """Per run, latitude band (lo, hi] and valid time: the band's typical forecast (pred >= 0)
    and typical observation (truth >= 0), and the error between the two.

    A group is one band of one frame, its size bounded by the grid and the number of leads,
    so Spark's exact median aggregate holds it safely.
    """
    r = in_bands(apply_mask(aligned, mask, "drop"), bounds)
    r = r.withColumn("band_hi", (F.ceil(F.col("lat") / band) * band).cast("int"))
    agg = F.median if stat == "median" else F.avg
    if stat not in ("median", "mean"):
        raise ValueError("stat must be 'median' or 'mean'")
    g = r.groupBy("run_name", "band_hi", "valid_ts").agg(
        agg(F.when(F.col("pred") >= 0, F.col("pred"))).alias("pred_stat"),
        agg(F.when(F.col("truth") >= 0, F.col("truth"))).alias("truth_stat"),
    )
    g = g.where(F.col("pred_stat").isNotNull() & F.col("truth_stat").isNotNull())
    abs_err = F.abs(F.col("pred_stat") - F.col("truth_stat"))
    return g.select(
        "run_name", "band_hi", "valid_ts", "pred_stat", "truth_stat",
        abs_err.alias("abs_err"), F.try_divide(abs_err, F.col("truth_stat")).alias("rel_err"),
    )


def band_box_stats(series: DataFrame) -> DataFrame:
    """Box-plot statistics of band-level relative error: quartiles (linear), whiskers at
    the furthest values within 1.5 IQR of the quartiles, and the outlier count."""
    r = series.where((F.col("pred_stat") > 0) & (F.col("truth_stat") > 0) & F.col("rel_err").isNotNull())
    keys = ["run_name", "band_hi"]
    q = exact_quantiles(r, keys, "rel_err", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    j = r.join(q, keys)
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("rel_err")
    g = j.groupBy(*keys).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(x >= lo_f, x)).alias("lo_whisker"),
        F.max(F.when(x <= hi_f, x)).alias("hi_whisker"),
        F.count_if((x < lo_f) | (x > hi_f)).alias("n_outliers"),
        F.count("*").alias("n"),
    )
    return g.select(*keys, "q1", "median", "q3", "lo_whisker", "hi_whisker", "n_outliers", "n")


def run_leaderboard(model_rows: DataFrame, base_rows: DataFrame) -> DataFrame:
    """Runs ranked by overall median relative error, beside the baseline's on the same
    cells and times; rank 1 is best and ties share a rank."""
    m = exact_quantiles(model_rows, ["run_name"], "rel_err", {"model_err": 0.5}).drop("_n")
    b = exact_quantiles(base_rows, ["run_name"], "rel_err", {"base_err": 0.5}).drop("_n")
    j = m.join(b, "run_name", "left")
    rank = F.rank().over(Window.orderBy("model_err"))
    return j.select(
        "run_name",
        run_int_token(F.col("run_name"), "otec").alias("otec"),
        "model_err",
        "base_err",
        F.try_divide(F.col("base_err"), F.col("model_err")).alias("skill"),
        rank.cast("int").alias("rank"),
    )


def compare_forecasts(forecasts: DataFrame, cells: DataFrame, sources: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Model, truth and previous-day baseline per forecast cell over the gap-filled series,
    with both relative errors.  Truth and baseline <= -1 and model <= 0 count as missing.

    `sources` names the observed time whose cells each slot holds (see
    :func:`gridcast.operators.frames.slot_sources`)."""
    parts = parts_of(forecasts)
    j = with_filled_value(forecasts, cells, sources, "_t", parts=parts)
    j = with_filled_value(j, cells, sources, "_b", lag_hours, parts)
    j = j.select(
        "run_name", "origin", "lead", "valid_ts", "lat", "lon",
        F.when(F.col("pred") > 0, F.col("pred")).alias("model"),
        F.when(F.col("_t") > -1, F.col("_t")).alias("truth"),
        F.when(F.col("_b") > -1, F.col("_b")).alias("baseline"),
    )
    return j.withColumn(
        "model_rel_err", F.try_divide(F.abs(F.col("model") - F.col("truth")), F.col("truth"))
    ).withColumn("base_rel_err", F.try_divide(F.abs(F.col("baseline") - F.col("truth")), F.col("truth")))


def branch_outputs(forecasts: DataFrame, cells: DataFrame) -> DataFrame:
    """Each branch's map before fusion beside the fused forecast and the clean truth."""
    t = cells.select(F.col("ts").alias("valid_ts"), "lat", "lon", F.col("value").alias("truth"))
    j = forecasts.join(t, ["valid_ts", "lat", "lon"], "left")
    return j.select("run_name", "origin", "lead", "lat", "lon", "pred", "close", "period", "trend", "truth")


def snap_value(pred: Column) -> Column:
    """Far-negative forecasts (<= -0.5) become the missing sentinel -1, slightly negative 0."""
    return F.when(pred <= -0.5, F.lit(-1.0)).when(pred < 0, F.lit(0.0)).otherwise(pred)


def snap_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("run_name", "origin", "lead", "lat", "lon", snap_value(F.col("pred")).alias("value"))


def _check_step(value, minutes: int, what: str):
    from gridcast.functions.time import to_utc

    v = to_utc(value)
    if v is None:
        return None
    if v.second or v.microsecond or v.minute % minutes:
        raise ValueError(f"{what} {v} is not on a {minutes}-minute boundary")
    return v


def available_forecasts(forecasts: DataFrame, run_name: str | None = None, start=None, end=None,
                        time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Valid times in [start, end] for which a run has stored forecasts, with the number of
    distinct cells forecast for each.  Bounds must lie on a lead step."""
    s = _check_step(start, time.lead_minutes, "start")
    e = _check_step(end, time.lead_minutes, "end")
    f = forecasts
    if run_name is not None:
        f = f.where(F.col("run_name") == run_name)
    if s is not None:
        f = f.where(F.col("valid_ts") >= ts_lit(s))
    if e is not None:
        f = f.where(F.col("valid_ts") <= ts_lit(e))
    cells = f.select("run_name", "valid_ts", "lat", "lon").distinct()
    return cells.groupBy("run_name", "valid_ts").agg(F.count("*").cast("int").alias("n_cells"))


def lead_minutes(aligned: DataFrame, start_minute: int = 10, horizon_minutes: int | None = None,
                 time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Lead label from the clock alone: per run the anchor is its first valid time
    whose minute of the hour is `start_minute`; earlier rows, and runs without one, drop out and
    ``pred_minute`` = minutes since the anchor modulo the horizon (default: the run's
    ``otec`` leads times the lead step)."""
    starts = aligned.where(F.minute("valid_ts") == start_minute)
    first = starts.groupBy("run_name").agg(F.min("valid_ts").alias("_anchor"))
    if horizon_minutes is None:
        horizon = run_int_token(F.col("run_name"), "otec") * time.lead_minutes
    else:
        horizon = F.lit(int(horizon_minutes))
    j = aligned.join(F.broadcast(first), "run_name").where(F.col("valid_ts") >= F.col("_anchor"))
    mins = F.floor((F.unix_seconds("valid_ts") - F.unix_seconds("_anchor")) / 60)
    return j.select(
        "run_name", "valid_ts", "lat", "lon", "origin", F.pmod(mins, horizon).cast("int").alias("pred_minute")
    )


def weighted_loss(forecasts: DataFrame, cells: DataFrame, sources: DataFrame, weights: DataFrame) -> DataFrame:
    """Training loss of stored forecasts: sum of weight * (pred - truth)^2 over cells and
    leads, divided by the number of leads with a truth frame; not divided by the weights.
    Truth is the gap-filled series, where an unobserved cell is -1."""
    f = forecasts.join(F.broadcast(weights.select("lat", "lon", "weight")), ["lat", "lon"])
    j = with_filled_value(f, cells, sources, "_t", parts=parts_of(forecasts)).where(F.col("_t").isNotNull())
    g = j.groupBy("run_name", "origin").agg(
        F.sum(F.col("weight") * (F.col("pred") - F.col("_t")) ** 2).alias("_s"),
        F.count_distinct("lead").alias("n_leads"),
    )
    return g.select("run_name", "origin", (F.col("_s") / F.col("n_leads")).alias("loss"), F.col("n_leads").cast("int"))
