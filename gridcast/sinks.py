"""Result writers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.sources.tables import write_partitioned


def write_error_stats(stats: DataFrame, path: str) -> None:
    """One CSV with header per run (folder ``run_name=...``), replaced on rerun."""
    # A run's statistics are a few dozen rows: one task per run writes one file.
    write_partitioned(stats.repartition("run_name"), path, ["run_name"], fmt="csv", header="true")
