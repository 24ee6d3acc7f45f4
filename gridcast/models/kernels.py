"""Kernels that forecast a map from the surroundings of each cell.

For each lead, the forecast map is a bias plus one kernel on the map at the origin plus
another on the map a day before the valid time.  The kernels are the weighted least-squares
fit over all training origins.  All they need are sums of products between cells and their
neighbours, which Spark adds up over blocks of origins; each frame is sent to the few blocks
that use it, not to every origin and lead.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.arrays import sum_arrays
from gridcast.session import ship_by_value
from gridcast.specs import DEFAULT_GRID, DEFAULT_TIME, GridSpec, TimeSpec

KERNEL = 5
BLOCK_SECONDS = 6 * 3600
_DAY = 86400

ship_by_value(sys.modules[__name__])


def neighbourhoods(frame: np.ndarray, size: int) -> np.ndarray:
    """(cells, size * size) surroundings of each cell of a frame, 0 outside the grid."""
    around = np.pad(frame, size // 2)
    return np.lib.stride_tricks.sliding_window_view(around, (size, size)).reshape(frame.size, size * size)


def block_products(frames: dict[int, np.ndarray], origins: list[tuple[int, str]], weight: np.ndarray, leads: int, step: int, size: int) -> pd.DataFrame:
    """Weighted sums of products over the origins of a block: (lead, split, sums).

    sums holds the number of origins and then the products of the latest map's neighbourhoods,
    those of the day before, 1 and the truth, each with each.  An origin counts for a lead if
    the frames at the origin, at the valid time and a day before that are all there."""
    k = size * size
    width = k + 2
    valid = sorted({at + lead * step for at, _ in origins for lead in range(1, leads + 1)})
    valid = [t for t in valid if t in frames and t - _DAY in frames]
    place = {t: i for i, t in enumerate(valid)}
    rest = np.ones((weight.size, len(valid), width))
    for t, i in place.items():
        rest[:, i, :k] = neighbourhoods(frames[t - _DAY], size)
        rest[:, i, -1] = frames[t].ravel()
    own = {i: (rest[:, i] * weight[:, None]).T @ rest[:, i] for i in place.values()}
    sums: dict[tuple[int, str], np.ndarray] = {}
    for at, split in origins:
        wanted = [(lead, place[at + lead * step]) for lead in range(1, leads + 1) if at + lead * step in place]
        if at not in frames or not wanted:
            continue
        latest = neighbourhoods(frames[at], size)
        weighted = (latest * weight[:, None]).T
        square = weighted @ latest
        low, high = wanted[0][1], wanted[-1][1] + 1  # valid times are sorted, so these are neighbours
        cross = (weighted @ rest[:, low:high].reshape(weight.size, -1)).reshape(k, high - low, width)
        for lead, i in wanted:
            total = sums.setdefault((lead, split), np.zeros(1 + (k + width) ** 2))
            total[0] += 1
            products = total[1:].reshape(k + width, k + width)
            products[:k, :k] += square
            products[:k, k:] += cross[:, i - low]
            products[k:, :k] += cross[:, i - low].T
            products[k:, k:] += own[i]
    return pd.DataFrame([(*key, total) for key, total in sums.items()], columns=["lead", "split", "sums"])


def neighbour_products(
    frames: DataFrame, origins: DataFrame, weights: np.ndarray, leads: int, size: int = KERNEL, grid: GridSpec = DEFAULT_GRID, time: TimeSpec = DEFAULT_TIME
) -> DataFrame:
    """`block_products` over all origins (origin, split): one row per lead and split.

    `weights` has one loss weight per cell, in the order of the frames' values."""
    if size % 2 != 1:
        raise ValueError("size must be odd")
    step = time.lead_minutes * 60
    weights = np.asarray(weights, dtype=np.float64)

    def of_block(frames: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        maps = {int(t): np.asarray(v, dtype=np.float64).reshape(grid.n_lat, grid.n_lon) for t, v in zip(frames["at"], frames["values"], strict=True)}
        wanted = sorted((int(t), s) for t, s in zip(origins["at"], origins["split"], strict=True))
        return block_products(maps, wanted, weights, leads, step, size)

    seconds, ahead = F.unix_seconds("ts"), leads * step
    # a frame serves as the latest map or truth of the blocks before it, and of those a day later
    blocks = [F.sequence(F.floor((seconds + shift - ahead) / BLOCK_SECONDS), F.floor((seconds + shift) / BLOCK_SECONDS)) for shift in (0, _DAY)]
    dealt = frames.select(seconds.alias("at"), "values", F.explode(F.array_union(*blocks)).alias("block"))
    seconds = F.unix_seconds("origin")
    wanted = origins.select(seconds.alias("at"), "split", F.floor(seconds / BLOCK_SECONDS).alias("block")).distinct()
    products = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInPandas(of_block, "lead int, split string, sums array<double>")
    return sum_arrays(products, ["lead", "split"], "sums")


def _fit(products: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Least-squares parameters, 0 for those not in `used`; the shortest of several solutions.

    Inputs are first brought to one scale, so that what counts as dependent doesn't hang on units."""
    xx, xy = products[np.ix_(used, used)], products[used, -1]
    scale = np.sqrt(np.maximum(np.diag(xx), 1e-300))
    theta = np.zeros(len(products) - 1)
    theta[used] = np.linalg.pinv(xx / np.outer(scale, scale), rcond=1e-12, hermitian=True) @ (xy / scale) / scale
    return theta


def _mean_loss(sums: np.ndarray | None, theta: np.ndarray) -> float | None:
    if sums is None:
        return None
    t = np.append(theta, -1.0)
    return max(0.0, float(t @ sums[1:].reshape(len(t), len(t)) @ t)) / float(sums[0])


def learn_kernels(products: DataFrame, size: int = KERNEL) -> DataFrame:
    """The best kernels per lead and what they are worth: (lead, bias, latest, previous,
    n_train, n_val, train_loss, val_loss, cell_loss, base_loss).

    Losses are means over origins of the weighted squared error of a map: of the kernels, of
    the best fit that sees only the cell itself, and of the unchanged map of the day before.
    `products` has a row per lead and split, so the fits are small and of fixed size."""
    k = size * size
    found: dict[int, dict[str, np.ndarray]] = {}
    for lead, split, sums in products.collect():
        found.setdefault(lead, {})[split] = np.array(sums)
    centre = np.array([k // 2, k + k // 2, 2 * k])
    unchanged = np.zeros(2 * k + 1)
    unchanged[k + k // 2] = 1.0
    rows = []
    for lead, of in sorted(found.items()):
        if "train" not in of:
            continue
        train, held_out = of["train"], of.get("validation")
        matrix = train[1:].reshape(2 * k + 2, 2 * k + 2)
        theta = _fit(matrix, np.arange(2 * k + 1))
        losses = _mean_loss(train, theta), _mean_loss(held_out, theta), _mean_loss(held_out, _fit(matrix, centre)), _mean_loss(held_out, unchanged)
        n_val = 0 if held_out is None else int(held_out[0])
        rows.append((lead, float(theta[-1]), theta[:k].tolist(), theta[k : 2 * k].tolist(), int(train[0]), n_val, *losses))
    schema = "lead int, bias double, latest array<double>, previous array<double>, n_train long, n_val long, train_loss double, val_loss double, cell_loss double, base_loss double"
    return products.sparkSession.createDataFrame(rows, schema)
