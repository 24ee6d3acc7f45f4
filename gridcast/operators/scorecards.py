"""Scorecards: forecasts beside the previous-day baseline on identical rows.

A comparison is fair only where both sides are scored on the same cells and times, so every
report here starts from :func:`paired_rows`.  ``skill`` is the baseline's median relative
error over the model's: above 1 the model wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.functions.runs import run_config_columns
from gridcast.operators.verify import group_medians
from gridcast.sources.tables import join_dealt

LON_RANGES = ((-110.0, -76.0), (-74.0, -38.0), (-36.0, -2.0), (0.0, 34.0))
LAT_EDGES = (10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0)


def paired_rows(kept: DataFrame, baseline: DataFrame) -> DataFrame:
    """Scored forecast rows whose baseline can be scored as well: it exists, is not negative
    and differs from the truth.  Adds ``base_rel_err``."""
    b = baseline.where((F.col("baseline") >= 0) & (F.col("abs_err") > 0))
    b = b.select("run_name", "valid_ts", "lat", "lon", F.col("rel_err").alias("base_rel_err"))
    return join_dealt(kept, b, ["run_name", "valid_ts", "lat", "lon"])


def skill_table(paired: DataFrame, keys: Sequence[str], *extra) -> DataFrame:
    """Per group: model_err, base_err, skill, the row count n and any `extra` aggregates."""
    keys = list(keys)
    medians = group_medians(paired, keys, {"model_err": "rel_err", "base_err": "base_rel_err"})
    counts = paired.groupBy(*keys).agg(F.count("*").alias("n"), *extra)
    return counts.join(medians, keys).withColumn("skill", F.try_divide("base_err", "model_err"))


def forecast_skill_by_lead(paired: DataFrame) -> DataFrame:
    """Skill per run and lead, and the first lead at which the run stops beating the
    baseline (``stops_at``, null when it never does)."""
    table = skill_table(paired, ["run_name", "pred_minute"])
    lost = F.when(F.col("skill") <= 1, F.col("pred_minute"))
    stops = F.min(lost).over(Window.partitionBy("run_name"))  # one row per lead of a run
    return table.select("run_name", "pred_minute", "model_err", "base_err", "skill", stops.alias("stops_at"), "n")


def _ranges_holding(value: str, ranges: Sequence[tuple[float, float]], names: tuple[str, str], open_below: bool):
    """The ranges that hold `value`, as an array of structs."""
    lo, hi = names
    all_ranges = F.array(*[F.struct(F.lit(float(a)).alias(lo), F.lit(float(b)).alias(hi)) for a, b in ranges])
    x = F.col(value)
    return F.filter(all_ranges, lambda r: ((x > r[lo]) if open_below else (x >= r[lo])) & (x <= r[hi]))


def regional_scorecard(
    paired: DataFrame,
    lon_ranges: Sequence[tuple[float, float]] = LON_RANGES,
    lat_edges: Sequence[float] = LAT_EDGES,
) -> DataFrame:
    """Skill and mean error per run, longitude range (inclusive), latitude band (lo, hi] and lead.

    Ranges may overlap, and a row counts in each that holds it; rows in no range or no band
    drop out."""
    bands = list(zip(lat_edges[:-1], lat_edges[1:], strict=True))
    if any(a >= b for a, b in bands):
        raise ValueError("lat_edges must ascend")
    rows = paired.select("*", F.inline(_ranges_holding("lon", lon_ranges, ("lon_lo", "lon_hi"), False)))
    rows = rows.select("*", F.inline(_ranges_holding("lat", bands, ("band_lo", "band_hi"), True)))
    keys = ["run_name", "lon_lo", "lon_hi", "band_lo", "band_hi", "pred_minute"]
    table = skill_table(rows, keys, F.avg(F.col("pred") - F.col("truth")).alias("bias"))
    return table.select(*keys, "model_err", "base_err", "skill", "bias", "n")


def storm_scorecard(paired: DataFrame, storms: DataFrame) -> DataFrame:
    """Skill per run, storm and phase, beside the run's own error in quiet times.

    The main phase ends with the hour of the storm's lowest index; `storms` comes from
    :func:`gridcast.operators.activity.storm_events` and is joined by the hour, with a row per
    stormy hour."""
    hours = storms.select(
        "storm_start", "min_ts", "min_level",
        F.explode(F.sequence(F.date_trunc("hour", "storm_start"), F.date_trunc("hour", "storm_end"), F.expr("interval 1 hour"))).alias("_hour"),
    )
    rows = paired.withColumn("_hour", F.date_trunc("hour", "valid_ts")).join(F.broadcast(hours), "_hour", "left")
    main = F.col("_hour") <= F.date_trunc("hour", "min_ts")
    stormy = rows.where(F.col("storm_start").isNotNull()).withColumn("phase", F.when(main, "main").otherwise("recovery"))
    table = skill_table(stormy, ["run_name", "storm_start", "phase"], F.first("min_level").alias("min_level"))
    quiet = exact_quantiles(rows.where(F.col("storm_start").isNull()), ["run_name"], "rel_err", {"quiet_err": 0.5})
    return table.join(quiet.drop("_n"), "run_name", "left").select(
        "run_name", "storm_start", "phase", "min_level", "model_err", "base_err", "skill", "quiet_err",
        F.try_divide("model_err", "quiet_err").alias("storm_factor"), "n",
    )


def head_to_head_runs(kept: DataFrame) -> DataFrame:
    """Every two runs on the forecasts that both made for the same origin, lead and cell, and
    the hyperparameters in which their names differ.

    A forecast is made at most once by each run, so a join key holds at most one row per run."""
    at = ["origin", "lead", "lat", "lon"]
    a, b = (kept.select(*at, F.col("run_name").alias(f"run_{s}"), F.col("rel_err").alias(f"rel_{s}")) for s in "ab")
    met = a.join(b, at).where(F.col("run_a") < F.col("run_b"))
    runs = ["run_a", "run_b"]
    medians = group_medians(met, runs, {"err_a": "rel_a", "err_b": "rel_b"})
    counts = met.groupBy(*runs).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rel_a") < F.col("rel_b")).alias("wins_a"),
        F.count_if(F.col("rel_b") < F.col("rel_a")).alias("wins_b"),
    )
    config_a, config_b = (F.struct(*run_config_columns(F.col(r))) for r in runs)
    table = counts.join(medians, runs).withColumn("_a", config_a).withColumn("_b", config_b)
    names = [c for c in table.schema["_a"].dataType.names if c != "load_seconds"]
    differs = [F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in names]
    return table.select(*runs, "n", "err_a", "err_b", "wins_a", "wins_b", F.array_compact(F.array(*differs)).alias("differs"))
