"""Model runs: the catalog of runs and their hyperparameters, and forecast validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.runs import run_config_columns, run_int_token
from gridcast.sources.tables import dealt


def run_catalog(forecasts_raw: DataFrame, losses_raw: DataFrame) -> DataFrame:
    """One row per run found in either table, with typed hyperparameters and row counts."""
    f = forecasts_raw.groupBy("run_name").agg(F.count("*").alias("n_forecast_rows"))
    lo = losses_raw.groupBy("run_name").agg(F.count("*").alias("n_loss_rows"))
    j = f.join(lo, "run_name", "full")
    return j.select(
        "run_name",
        *run_config_columns(F.col("run_name")),
        F.coalesce("n_forecast_rows", F.lit(0)).cast("long").alias("n_forecast_rows"),
        F.coalesce("n_loss_rows", F.lit(0)).cast("long").alias("n_loss_rows"),
    )


def validate_forecasts(raw: DataFrame) -> DataFrame:
    """Per run and origin: rows, keys, leads, cells, conflicting keys, keys flagged missing
    (largest pred <= -0.5) and completeness against the run's ``otec`` leads."""
    rows = dealt(raw.select("run_name", "origin", "lead", "mlat", "mlon", "pred"), "run_name", "origin")
    per_key = rows.groupBy("run_name", "origin", "lead", "mlat", "mlon").agg(
        F.count("*").alias("_rows"), F.min("pred").alias("_lo"), F.max("pred").alias("_hi")
    )
    g = per_key.groupBy("run_name", "origin").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_distinct("lead").cast("int").alias("n_leads"),
        F.count_distinct("mlat", "mlon").cast("int").alias("n_cells"),
        F.count_if(F.col("_lo") != F.col("_hi")).alias("n_conflicts"),
        F.count_if(F.col("_hi") <= -0.5).alias("n_missing"),
        F.min("lead").alias("_min_lead"),
        F.max("lead").alias("_max_lead"),
    )
    otec = run_int_token(F.col("run_name"), "otec")
    complete = (
        (F.col("n_leads") == F.col("otec"))
        & (F.col("_min_lead") == 1)
        & (F.col("_max_lead") == F.col("otec"))
        & (F.col("n_keys") == F.col("n_leads") * F.col("n_cells"))
    )
    g = g.withColumn("otec", otec)
    return g.select(
        "run_name", "origin", "n_rows", "n_keys", "n_leads", "n_cells", "n_conflicts", "n_missing", "otec",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )
