"""Storm activity: the hourly Dst index, its bands, storm episodes and errors by band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.series import runs_of
from gridcast.functions.time import ts_lit
from gridcast.operators.masks import apply_mask
from gridcast.operators.verify import histogram_shares, lead_stats
from gridcast.functions.quantiles import exact_quantiles
from gridcast.specs import ACTIVITY_BANDS


def read_activity_index(dst: DataFrame, start=None, end=None) -> DataFrame:
    """One row per hour in [start, end): the mean of the hour's distinct non-null levels."""
    d = dst
    if start is not None:
        d = d.where(F.col("hour_ts") >= ts_lit(start))
    if end is not None:
        d = d.where(F.col("hour_ts") < ts_lit(end))
    level = F.when(~F.isnan("dst"), F.col("dst"))
    return d.select("hour_ts", level.alias("_l")).groupBy(F.col("hour_ts").alias("ts")).agg(
        F.expr("avg(DISTINCT _l)").alias("level")
    )


def band_of(level: Column, bands=ACTIVITY_BANDS) -> tuple[Column, Column]:
    """(band_lo, band_hi) of the half-open band holding `level`, or nulls."""
    lo = F.lit(None).cast("int")
    hi = F.lit(None).cast("int")
    for a, b in reversed(bands):
        inside = (level >= a) & (level < b)
        lo = F.when(inside, F.lit(a)).otherwise(lo)
        hi = F.when(inside, F.lit(b)).otherwise(hi)
    return lo, hi


def tag_activity(rows: DataFrame, activity: DataFrame, bands=ACTIVITY_BANDS) -> DataFrame:
    """Rows tagged with the level of the index hour holding their valid time and its band;
    rows without a level or outside all bands drop out.  The index has one row per hour, so
    the join is an equi join on the truncated hour."""
    a = activity.select(F.col("ts").alias("_hour"), "level").where(F.col("level").isNotNull())
    j = rows.withColumn("_hour", F.date_trunc("hour", "valid_ts")).join(a, "_hour").drop("_hour")
    lo, hi = band_of(F.col("level"), bands)
    return j.withColumn("band_lo", lo).withColumn("band_hi", hi).where(F.col("band_lo").isNotNull())


def storm_events(activity: DataFrame, threshold: float = -50.0) -> DataFrame:
    """Maximal runs of consecutive hours with level < threshold; a missing hour or a null
    level ends a run.  Reports the run's bounds, length, lowest level and its first hour."""
    s = activity.where(F.col("level") < threshold).select(
        "ts", "level", F.floor(F.unix_seconds("ts") / 3600).cast("long").alias("_k"), F.to_date("ts").alias("_day")
    )
    r = runs_of(s, "_k", "_day")
    g = r.groupBy("run_start").agg(
        F.min("ts").alias("storm_start"),
        F.max("ts").alias("storm_end"),
        F.count("*").cast("int").alias("n_hours"),
        F.min(F.struct("level", "ts")).alias("_m"),
    )
    return g.select(
        "storm_start", "storm_end", "n_hours", F.col("_m.level").alias("min_level"), F.col("_m.ts").alias("min_ts")
    )


def error_by_activity(tagged: DataFrame, mask: DataFrame) -> DataFrame:
    """Median relative error per run, activity band and well-observed cell."""
    keys = ["run_name", "band_lo", "band_hi", "lat", "lon"]
    r = apply_mask(tagged, mask, "drop").where(F.col("rel_err").isNotNull())
    q = exact_quantiles(r, keys, "rel_err", {"median_rel_err": 0.5})
    return q.select(*keys, "median_rel_err", F.col("_n").alias("n"))


def error_histogram_by_activity(tagged: DataFrame, mask: DataFrame, n_bins: int = 99) -> DataFrame:
    """Relative error shares in `n_bins` bins on [0, 1] per run and activity band, over
    well-observed cells with 1e-8 < rel_err < 100, reported at bin centres."""
    r = apply_mask(tagged, mask, "drop").where((F.col("rel_err") > 1e-8) & (F.col("rel_err") < 100))
    return histogram_shares(r, ["run_name", "band_lo", "band_hi"], "rel_err", n_bins, report="centre")


def storm_error_by_lead(kept: DataFrame, activity: DataFrame) -> DataFrame:
    """The error-by-lead statistics split by activity band (median, sample deviation, n)."""
    t = tag_activity(kept, activity)
    s = lead_stats(t, ["run_name", "band_lo", "band_hi", "pred_minute"], "median",
                   names=("median_rel_err", "std_rel_err"))
    return s
