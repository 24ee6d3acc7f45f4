"""Stored model forecasts: one row per run, origin, lead and cell, with branch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import add_minutes
from gridcast.session import path_exists, remove_own, work_dir
from gridcast.sources.tables import dealt, write_partitioned
from gridcast.specs import DEFAULT_TIME, TimeSpec

RAW_FORECAST_SCHEMA = (
    "run_name string, origin timestamp, lead int, mlat double, mlon double, "
    "pred double, close double, period double, trend double"
)
FORECAST_KEY = ["run_name", "origin", "lead", "lat", "lon"]
FORECAST_COLUMNS = FORECAST_KEY + ["valid_ts", "day", "pred", "close", "period", "trend"]


def ingest_forecasts(raw: DataFrame, time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """One row per (run_name, origin, lead, cell): the copy with the largest ``pred``.

    Re-runs append whole origins again, some with a changed forecast; keeping the largest
    is order-free, so appending copies changes nothing.  Copies tied on ``pred`` are
    settled by the branch outputs (nulls lowest), so one whole copy always wins.  ``valid_ts``
    is origin + lead steps and ``day`` its UTC date.  Branch outputs that `raw` lacks are left
    out, which changes no ``pred``.

    Rows are dealt by valid time and cell, in parts of a fixed size: all copies of a key meet
    there, and so do the forecasts of all runs for the observation they are compared with.
    """
    values = [c for c in ("pred", "close", "period", "trend") if c in raw.columns]
    valid = add_minutes(F.col("origin"), F.col("lead") * time.lead_minutes)
    rows = raw.select("run_name", "origin", "lead", F.col("mlat").alias("lat"), F.col("mlon").alias("lon"), valid.alias("valid_ts"), *values)
    copies = dealt(rows, "valid_ts", "lat", "lon").groupBy(*FORECAST_KEY, "valid_ts")
    if values == ["pred"]:
        g = copies.agg(F.max("pred").alias("pred"))  # a plain number stays in the fast hash aggregation
    else:
        g = copies.agg(F.max(F.struct(*values)).alias("_best")).select(*FORECAST_KEY, "valid_ts", "_best.*")
    return g.select(
        *FORECAST_KEY,
        "valid_ts",
        F.to_date("valid_ts").alias("day"),
        *values,
    )


def _dedupe_ingested(df: DataFrame) -> DataFrame:
    g = df.groupBy(*FORECAST_KEY).agg(
        F.max(F.struct("pred", "close", "period", "trend", "valid_ts", "day")).alias("_best")
    )
    return g.select(*FORECAST_KEY, "_best.valid_ts", "_best.day", "_best.pred", "_best.close",
                    "_best.period", "_best.trend")


def merge_forecasts(new_raw: DataFrame, table_path: str, time: TimeSpec = DEFAULT_TIME) -> None:
    """Merge new raw forecast rows into the table at `table_path`, written by run and day.

    Only the (run_name, day) partitions the new rows touch are rewritten: their stored rows
    and the new rows are deduplicated by key and staged under the session's checkpoint
    folder, then swapped in with dynamic partition overwrite.  Re-running with the same
    rows leaves the table unchanged.
    """
    spark = new_raw.sparkSession
    new = ingest_forecasts(new_raw, time)
    if path_exists(spark, table_path):
        old = spark.read.parquet(table_path)
        touched = new.select("run_name", "day").distinct()
        old = old.join(touched, ["run_name", "day"], "left_semi").select(*FORECAST_COLUMNS)
        merged = _dedupe_ingested(old.unionByName(new))
    else:
        write_partitioned(new, table_path, ["run_name", "day"])
        return
    stage = work_dir(spark, "forecast-merge")
    merged.write.mode("overwrite").parquet(stage)
    write_partitioned(spark.read.parquet(stage), table_path, ["run_name", "day"])
    remove_own(spark, stage)


def stored_forecasts(spark: SparkSession, table_path: str) -> DataFrame:
    """The forecasts merged so far."""
    value = "double"
    kinds = {"run_name": "string", "origin": "timestamp", "lead": "int", "valid_ts": "timestamp", "day": "date"}
    return spark.read.schema(", ".join(f"{c} {kinds.get(c, value)}" for c in FORECAST_COLUMNS)).parquet(table_path).select(FORECAST_COLUMNS)
