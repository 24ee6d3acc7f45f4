"""Branch fusion: the forecast as a matrix product along longitude of each branch map.

``out[lead, r, c] = sum over branches b and columns k of x_b[lead, r, k] * W_b[k, c]``,
one matrix per branch, shared by all leads and rows of a run.  Forecasts are taken in groups
of one run and day.  Learning is least squares: each group adds up the products of its rows
in blocks, Spark adds the blocks up over all groups, and each run's system is solved in a task
of its own.  Applying the matrices sends each group its run's matrices.

Maps may lack longitudes.  A branch value that is missing adds nothing, in learning as in
applying; a missing target takes its row out of that column's equations alone.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.arrays import sum_arrays
from gridcast.functions.grid import grid_col
from gridcast.session import ship_by_value
from gridcast.specs import DEFAULT_GRID, GridSpec

BRANCHES = ("close", "period", "trend")
_ROW = ["origin", "lead", "lat"]

ship_by_value(sys.modules[__name__])


def map_rows(cells: pd.DataFrame, columns: list[str], n_lon: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The map rows (origin, lead, lat) of a group, and their values by column and longitude,
    not a number where there is none."""
    rows = cells.groupby(_ROW, sort=False)
    values = np.full((rows.ngroups, len(columns), n_lon), np.nan)
    values[rows.ngroup().to_numpy(), :, cells["col"].to_numpy()] = cells[columns].to_numpy(dtype=np.float64)
    return cells.drop_duplicates(_ROW)[_ROW], values


def row_products(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Products of inputs with each other and with targets, and, for each target column with
    gaps, the inputs' products over just the rows that lack it."""
    gaps = np.isnan(y)
    out = {"inputs": x.T @ x, "targets": x.T @ np.where(gaps, 0.0, y)}
    for column in np.flatnonzero(gaps.any(axis=0)).tolist():
        lacking = x[gaps[:, column]]
        out[f"gap {column}"] = lacking.T @ lacking
    return out


def solve_columns(sums: dict[str, np.ndarray], n_lon: int, ridge: float) -> np.ndarray:
    """(inputs, n_lon) weights; columns with the same equations are solved together."""
    size = len(BRANCHES) * n_lon
    inputs, targets = sums["inputs"].reshape(size, size), sums["targets"].reshape(size, n_lon)
    small = ridge * max(np.trace(inputs) / size, 1e-12) * np.eye(size)
    gaps = {int(part.split()[1]): s.reshape(size, size) for part, s in sums.items() if part.startswith("gap")}
    whole = [c for c in range(n_lon) if c not in gaps]
    out = np.zeros((size, n_lon))
    out[:, whole] = np.linalg.solve(inputs + small, targets[:, whole])
    for column, lacking in gaps.items():
        out[:, column] = np.linalg.solve(inputs - lacking + small, targets[:, column])
    return out


def _by_column(forecasts: DataFrame, columns: list[str], grid: GridSpec) -> DataFrame:
    """Forecast cells with their day and column in the map, null outside the grid."""
    col = grid_col(F.col("lon"), grid)
    inside = F.when(col.between(0, grid.n_lon - 1), col)
    return forecasts.select("run_name", F.to_date("origin").alias("day"), *_ROW, "lon", inside.alias("col"), *columns)


def fit_fusion(forecasts: DataFrame, target: str = "pred", ridge: float = 1e-9, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each run's branch matrices that best rebuild `target` from the branch maps:
    (run_name, matrices), by branch, then from-longitude, then to-longitude.

    The ridge, a share of the inputs' mean square, settles branches that a run doesn't have."""

    def add_up(cells: pd.DataFrame) -> pd.DataFrame:
        _, values = map_rows(cells, [*BRANCHES, target], grid.n_lon)
        x = np.nan_to_num(values[:, :-1]).reshape(len(values), -1)
        parts = row_products(x, values[:, -1])
        return pd.DataFrame({"run_name": cells["run_name"].iloc[0], "part": list(parts), "sums": [p.ravel() for p in parts.values()]})

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        found = solve_columns(dict(zip(sums["part"], sums["sums"], strict=True)), grid.n_lon, ridge)
        return pd.DataFrame({"run_name": sums["run_name"].iloc[:1], "matrices": [found.ravel()]})

    groups = _by_column(forecasts, [*BRANCHES, target], grid).where(F.col("col").isNotNull()).groupBy("run_name", "day")
    sums = sum_arrays(groups.applyInPandas(add_up, "run_name string, part string, sums array<double>"), ["run_name", "part"], "sums")
    return sums.groupBy("run_name").applyInPandas(solve, "run_name string, matrices array<double>")


def fuse(forecasts: DataFrame, matrices: DataFrame, grid: GridSpec = DEFAULT_GRID, keep: Sequence[str] = ()) -> DataFrame:
    """The forecast cells with their branch maps fused: (run_name, origin, lead, lat, lon, `keep`, fused).

    fused is null for a run without matrices, for a cell outside the grid and for one without any
    branch value in its row.  `keep` names columns to carry along, which saves a join afterwards."""
    names = ["run_name", *_ROW, "lon", *keep]

    def apply(cells: pa.Table, found: pa.Table) -> pa.Table:
        fused = np.full(len(cells), np.nan)
        values = cells.select(["run_name", *_ROW, "lon", "col", *BRANCHES]).to_pandas()
        placed = np.flatnonzero(values[["run_name", *_ROW, "lon", "col"]].notna().all(axis=1))
        if len(found) and len(placed):
            values = values.iloc[placed].astype({"col": int})
            _, rows = map_rows(values, list(BRANCHES), grid.n_lon)
            weights = found.column("matrices")[0].values.to_numpy().reshape(-1, grid.n_lon)
            maps = np.nan_to_num(rows).reshape(len(rows), -1) @ weights
            maps[np.isnan(rows).all(axis=(1, 2))] = np.nan
            fused[placed] = maps[values.groupby(_ROW, sort=False).ngroup().to_numpy(), values["col"].to_numpy()]
        return cells.select(names).append_column("fused", pa.array(fused, from_pandas=True))

    cells = _by_column(forecasts, [*BRANCHES, *keep], grid)
    days = cells.select("run_name", "day").distinct().join(matrices, "run_name").select(F.col("run_name").alias("of_run"), F.col("day").alias("of_day"), "matrices")
    kinds = {f.name: f.dataType.simpleString() for f in forecasts.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in names)
    return cells.groupBy("run_name", "day").cogroup(days.groupBy("of_run", "of_day")).applyInArrow(apply, schema + ", fused double")
