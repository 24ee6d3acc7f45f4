"""Scorecard jobs: where, when and at which lead a run beats the previous-day baseline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import reports
from gridcast.operators import scorecards as cards
from gridcast.operators.activity import storm_events
from gridcast.plans import inputs
from gridcast.plans.inputs import job
from gridcast.session import materialize, work_dir
from gridcast.sources.tables import stored, write_partitioned


def _paired(spark: SparkSession, folder: str, banded: bool = True) -> DataFrame:
    """Rows on which forecast and baseline both count; read twice by each report."""
    return materialize(cards.paired_rows(inputs.kept_rows(spark, folder, banded), inputs.baseline(spark, folder)))


@job
def forecast_skill_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline error per run and lead, and the lead where the model stops winning."""
    return cards.forecast_skill_by_lead(_paired(spark, folder))


@job
def regional_scorecard(spark: SparkSession, folder: str, lon_ranges=cards.LON_RANGES, lat_edges=cards.LAT_EDGES) -> DataFrame:
    """Model and baseline error by longitude range, latitude band and lead."""
    return cards.regional_scorecard(_paired(spark, folder, banded=False), lon_ranges, lat_edges)


@job
def storm_scorecard(spark: SparkSession, folder: str, threshold: float = -50.0) -> DataFrame:
    """Model and baseline error in the main and recovery phase of each storm."""
    return cards.storm_scorecard(_paired(spark, folder), storm_events(inputs.activity(spark, folder), threshold))


@job
def head_to_head_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every two runs compared on the forecasts that both made."""
    return cards.head_to_head_runs(inputs.kept_rows(spark, folder))


@job
def verification_report(spark: SparkSession, folder: str, lon_range=None, lat_range=None, time_range=None) -> DataFrame:
    """Model and baseline error overall, by lead, latitude band, time of day and storm band, for
    a region and a period of valid times (all by default, ends included)."""
    rows = reports.select_rows(_paired(spark, folder), lon_range, lat_range, time_range)
    return reports.verification_report(rows, inputs.activity(spark, folder))


@job
def blend_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All runs blended into one forecast per valid time and cell, stored by valid day under `out`."""
    blended = reports.blend_runs(inputs.fused_forecasts(spark, folder), inputs.clean_cells(spark, folder))
    # gathered by day, or every task would write a file to each day
    by_day = blended.withColumn("day", F.to_date("valid_ts")).hint("rebalance", "day")
    return stored(by_day, out or work_dir(spark, "blend"), ["day"]).drop("day")


@job
def forecast_intervals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far observations stray from each run's forecasts by lead, and how well that holds later.

    `out` (default: a fresh folder) gets the ranges and every forecast above 0 beside its own."""
    root = out or work_dir(spark, "intervals")
    forecasts = inputs.fused_forecasts(spark, folder)
    ranges = materialize(reports.forecast_intervals(forecasts, inputs.aligned(spark, folder), inputs.mask(spark, folder)))
    write_partitioned(ranges, os.path.join(root, "ranges"), ["run_name"])
    ranged = reports.with_ranges(forecasts, ranges).withColumn("day", F.to_date("valid_ts"))
    write_partitioned(ranged, os.path.join(root, "forecasts"), ["run_name", "day"])
    return ranges
