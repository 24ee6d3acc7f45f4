"""Reports on chosen parts of the maps, and products that combine or qualify stored forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.functions.time import ts_lit
from gridcast.operators.activity import band_of
from gridcast.operators.masks import apply_mask
from gridcast.operators.scorecards import skill_table
from gridcast.operators.verify import day_windows, truth_cells, window_start
from gridcast.sources.tables import join_dealt
from gridcast.specs import ACTIVITY_BANDS, DEFAULT_GRID, DEFAULT_TIME, GridSpec, TimeSpec

#: Forecasts at or below this are missing.
MISSING_FORECAST = -0.5


def select_rows(rows: DataFrame, lon_range=None, lat_range=None, time_range=None) -> DataFrame:
    """Rows inside the given ranges of lon, lat and valid_ts, both ends included; None takes all."""
    for column, limits in (("lon", lon_range), ("lat", lat_range)):
        if limits is not None:
            rows = rows.where(F.col(column).between(*limits))
    if time_range is not None:
        rows = rows.where(F.col("valid_ts").between(*map(ts_lit, time_range)))
    return rows


def verification_report(paired: DataFrame, activity: DataFrame, band: int = 10) -> DataFrame:
    """Model and baseline error of each run overall and by lead, latitude band, time of day and
    storm band: one row per (run_name, report, part) with rows.

    `paired` comes from :func:`gridcast.operators.scorecards.paired_rows`.  A row outside all
    time windows or storm bands is missing from that report only."""
    levels = activity.select(F.col("ts").alias("_hour"), "level")  # one row per hour
    rows = paired.withColumn("_hour", F.date_trunc("hour", "valid_ts")).join(F.broadcast(levels), "_hour", "left")
    parts = {
        "all": F.lit(0),
        "lead": F.col("pred_minute"),
        "band": F.ceil(F.col("lat") / band) * band,
        "hour": window_start(F.col("valid_ts"), day_windows()),
        "activity": band_of(F.col("level"), ACTIVITY_BANDS)[0],
    }
    named = F.array(*[F.struct(F.lit(report).alias("report"), part.cast("int").alias("part")) for report, part in parts.items()])
    rows = rows.select("run_name", "rel_err", "base_rel_err", F.inline(named)).where(F.col("part").isNotNull())
    keys = ["run_name", "report", "part"]
    return skill_table(rows, keys).select(*keys, "model_err", "base_err", "skill", "n")


def latitude_profiles(
    frames: DataFrame, lats: Sequence[float] | None = None, times: Sequence | None = None, lon_range: tuple[float, float] | None = None, grid: GridSpec = DEFAULT_GRID
) -> DataFrame:
    """The values along each latitude from west to east: (ts, lat, values, n_cells, median, peak_lon).

    `lats`, `times` and `lon_range` (inclusive) select; by default all are taken.  Latitudes off
    the grid, times without a frame and profiles without a value are left out.  peak_lon is the
    longitude of the greatest value, the westernmost of equals."""
    all_lats = [grid.lat_min + i * grid.lat_step for i in range(grid.n_lat)]
    rows = [i for i, lat in enumerate(all_lats) if lats is None or lat in set(map(float, lats))]
    west, east = lon_range or (grid.lon_min, grid.lon_max)
    columns = [i for i in range(grid.n_lon) if west <= grid.lon_min + i * grid.lon_step <= east]
    if times is not None:
        frames = frames.where(F.col("ts").isin([ts_lit(t) for t in times]) if len(times) else F.lit(False))
    first, width = (columns[0], len(columns)) if columns and rows else (0, 0)
    picked = F.array(*[F.lit(i) for i in rows]).cast("array<int>")
    profile = F.transform(
        picked,
        lambda i: F.struct(
            (i * grid.lat_step + grid.lat_min).cast("double").alias("lat"), F.slice("values", i * grid.n_lon + first + 1, F.lit(width)).alias("values")
        ),
    )
    found = frames.select("ts", F.inline(profile)).withColumn("_seen", F.array_sort(F.array_compact("values")))
    n, at = F.size("_seen"), F.array_position("values", F.array_max("values"))
    middle = (F.get("_seen", F.floor((n - 1) / 2).cast("int")) + F.get("_seen", F.floor(n / 2).cast("int"))) / 2
    peak = (at - 1 + first) * grid.lon_step + grid.lon_min
    return found.where(n > 0).select("ts", "lat", "values", n.alias("n_cells"), middle.alias("median"), peak.cast("double").alias("peak_lon"))


def blend_runs(forecasts: DataFrame, cells: DataFrame) -> DataFrame:
    """One forecast per valid time and cell out of all runs: their median, the least and the
    greatest, and the blend's relative error beside the mean of the runs' own.

    A run votes once, with its latest forecast; missing forecasts don't vote, and slightly
    negative ones count as 0.  Votes are sorted and counted where they lie after one shuffle by
    time and cell, and a place holds one per run."""
    at = ["valid_ts", "lat", "lon"]
    usable = forecasts.where((F.col("pred") > MISSING_FORECAST) & ~F.isnan("pred")).select("run_name", *at, "lead", F.greatest("pred", F.lit(0.0)).alias("pred"))
    placed = [*at, "_place"]
    rows = join_dealt(usable, truth_cells(cells), at, "left", number="_place")
    # a run forecasts a time and cell once per lead
    votes = rows.groupBy("run_name", *placed).agg(F.min_by("pred", "lead").alias("pred"), F.max("truth").alias("truth"))
    place = Window.partitionBy(*placed)
    votes = votes.select("*", F.row_number().over(place.orderBy("pred")).alias("_rank"), F.count("*").over(place).alias("_n"))
    middle = F.abs(2 * F.col("_rank") - F.col("_n") - 1) <= 1

    def error(pred):
        return F.try_divide(F.abs(pred - F.col("truth")), F.abs("truth"))

    blended = votes.withColumn("_err", error(F.col("pred"))).groupBy(*placed).agg(
        F.count("*").cast("int").alias("n_runs"), F.avg(F.when(middle, F.col("pred"))).alias("_median"), F.min("pred").alias("low"), F.max("pred").alias("high"),
        F.max("truth").alias("truth"), F.avg("_err").alias("runs_err"),
    )
    return blended.select(*at, "n_runs", F.col("_median").alias("pred"), "low", "high", "truth", error(F.col("_median")).alias("rel_err"), "runs_err")


def forecast_intervals(forecasts: DataFrame, aligned: DataFrame, mask: DataFrame, fitted: float = 0.8, time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Per run and lead, the range of truth / forecast that held four fifths of its earlier errors,
    and the share of later observations inside: (run_name, pred_minute, low, high, n_fit, n_check, coverage).

    The first `fitted` of a run's origins in time order give the range, the others check it."""
    order = Window.partitionBy("run_name")
    origins = forecasts.select("run_name", "origin").distinct()  # a window holds a run's origins, not its rows
    fits = F.row_number().over(order.orderBy("origin")) <= F.bround(F.count("*").over(order) * F.lit(fitted))
    rows = apply_mask(aligned, mask, "drop").where((F.col("pred") > 0) & (F.col("truth") > 0)).join(origins.select("*", fits.alias("_fits")), ["run_name", "origin"])
    minute = ((F.col("lead") - 1) * time.lead_minutes).cast("int").alias("pred_minute")
    rows = rows.select("run_name", minute, "_fits", (F.col("truth") / F.col("pred")).alias("_ratio"))
    keys = ["run_name", "pred_minute"]
    ranges = exact_quantiles(rows.where("_fits"), keys, "_ratio", {"low": 0.1, "high": 0.9}).withColumnRenamed("_n", "n_fit")
    inside = F.col("_ratio").between(F.col("low"), F.col("high"))
    checks = rows.where(~F.col("_fits")).join(ranges, keys).groupBy(*keys).agg(F.count("*").alias("n_check"), F.avg(inside.cast("double")).alias("coverage"))
    return ranges.join(checks, keys, "left").select(*keys, "low", "high", "n_fit", F.coalesce("n_check", F.lit(0)).alias("n_check"), "coverage")


def with_ranges(forecasts: DataFrame, ranges: DataFrame, time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Forecasts above 0 with the range that `forecast_intervals` gives them (pred_low, pred_high)."""
    factors = ranges.select("run_name", (F.col("pred_minute") / time.lead_minutes + 1).cast("int").alias("lead"), "low", "high")
    rows = forecasts.where("pred > 0").join(factors, ["run_name", "lead"], "left")
    return rows.withColumns({"pred_low": F.col("pred") * F.col("low"), "pred_high": F.col("pred") * F.col("high")}).drop("low", "high")
