"""Neighbourhood operators on frames: median filter and weighted kernel (convolution).

A stencil needs each frame whole and nothing else, so it runs inside the task that holds
the frame: Arrow batches of frames go to NumPy, which evaluates all cells of a chunk of
frames at once.  There is no shuffle and no per-row Python.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_by_value
from gridcast.specs import DEFAULT_GRID, DEFAULT_TIME, Branch, GridSpec, TimeSpec

_CHUNK = 32  # frames per NumPy step; bounds the k*k-fold window copy to tens of megabytes
_SORTED = 9  # up to this size, sorting each window is faster than counting

ship_by_value(sys.modules[__name__])


def _spread(frames: DataFrame) -> DataFrame:
    """Frames hashed by time over every core of the cluster.

    A stencil does k*k work per byte, so a partition count sized by bytes (adaptive
    execution merges small shuffle outputs, often into a single task) leaves most cores
    idle.  An explicit count is never coalesced; the extra shuffle moves each frame once
    (about 44 kB), which is small beside the stencil work on it.
    """
    spark = frames.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return frames.select("ts", "values").repartition(n, "ts")


def _windows(block: np.ndarray, k: int) -> np.ndarray:
    """(B, H, W) frames -> (B, H, W, k*k) neighbourhoods, zero outside the grid."""
    r = k // 2
    padded = np.pad(block, ((0, 0), (r, r), (r, r)), constant_values=0.0)
    win = np.lib.stride_tricks.sliding_window_view(padded, (k, k), axis=(1, 2))
    return win.reshape(block.shape[0], block.shape[1], block.shape[2], k * k)


def _frame_batches(batches, n_lat: int, n_lon: int, fn, null_at_or_below: float | None):
    n = n_lat * n_lon
    for batch in batches:
        ts = batch.column("ts")
        vals = batch.column("values")
        flat = vals.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=True)
        flat = np.where(np.isnan(flat), -1.0, flat)
        frames = flat.reshape(-1, n_lat, n_lon)
        out = np.empty_like(frames)
        for i in range(0, frames.shape[0], _CHUNK):
            out[i : i + _CHUNK] = fn(frames[i : i + _CHUNK])
        out = out.reshape(-1)
        mask = np.isnan(out)
        if null_at_or_below is not None:
            mask |= out <= null_at_or_below
        offsets = pa.array(np.arange(0, out.size + 1, n, dtype=np.int32))
        values = pa.ListArray.from_arrays(offsets, pa.array(out, mask=mask))
        yield pa.RecordBatch.from_arrays([ts, values], names=["ts", "values"])


def sorted_medians(block: np.ndarray, size: int) -> np.ndarray:
    """As `running_medians`, from a partly sorted copy of each window."""
    mid = size * size // 2
    return np.partition(_windows(block, size), mid, axis=-1)[..., mid]


def running_medians(block: np.ndarray, size: int) -> np.ndarray:
    """`size` x `size` medians of all cells of (B, H, W) frames, zero outside the grid.

    Every row of every frame has a window that slides along the longitudes and counts the
    values in it by rank.  A step takes one column of cells in and one out, so the work grows
    with the window's side and not with its area; counts by range of ranks find the median
    among them without a pass over all ranks."""
    b, h, w = block.shape
    r, mid = size // 2, size * size // 2
    padded = np.pad(block, ((0, 0), (r, r), (r, r)))
    flat = padded.reshape(b, -1)
    order = np.argsort(flat, axis=1)
    ordered = np.take_along_axis(flat, order, axis=1)
    place = np.zeros(flat.shape, dtype=np.int64)  # equal values share a rank
    np.cumsum(ordered[:, 1:] != ordered[:, :-1], axis=1, out=place[:, 1:])
    ranks, values = np.empty_like(place), np.empty_like(flat)
    np.put_along_axis(ranks, order, place, axis=1)
    np.put_along_axis(values, place, ordered, axis=1)
    ranks = ranks.reshape(padded.shape)

    width = int(np.sqrt(place[:, -1].max())) + 1
    rows = np.arange(b * h)
    kind = np.min_scalar_type(-size * size)
    ranges, counts = np.zeros((b * h, width), dtype=kind), np.zeros((b * h, width * width), dtype=kind)
    by_range = counts.reshape(b * h, width, width)

    def move(column: int, by: int) -> None:
        for i in range(size):
            rank = ranks[:, i : i + h, column].ravel()
            ranges[rows, rank // width] += by
            counts[rows, rank] += by

    out = np.empty_like(block)
    for column in range(w + 2 * r):
        move(column, 1)
        if column >= size:
            move(column - size, -1)
        if column < size - 1:
            continue
        up_to = np.cumsum(ranges, axis=1)
        found = np.argmax(up_to > mid, axis=1)
        before = up_to[rows, found] - ranges[rows, found]
        inside = np.cumsum(by_range[rows, found], axis=1) + before[:, None]
        rank = found * width + np.argmax(inside > mid, axis=1)
        out[:, :, column - size + 1] = values[rows // h, rank].reshape(b, h)
    return out


def median_filter(frames: DataFrame, size: int = 7, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """`size` x `size` median of every cell; outside the grid counts as 0, -1 cells take
    part as -1, and a result <= -1 is hidden (null).  Frames keep their layout."""
    if size % 2 != 1:
        raise ValueError("size must be odd")

    medians = sorted_medians if size <= _SORTED else running_medians
    schema = "ts timestamp, values array<double>"
    n_lat, n_lon = grid.n_lat, grid.n_lon
    return _spread(frames).mapInArrow(
        lambda it: _frame_batches(it, n_lat, n_lon, lambda block: medians(block, size), -1.0), schema
    )


def convolve_grid(
    frames: DataFrame,
    size: int = 5,
    weights: Sequence[Sequence[float]] | None = None,
    bias: float = 0.0,
    grid: GridSpec = DEFAULT_GRID,
) -> DataFrame:
    """bias + sum of w[dr][dc] * v(r + dr, c + dc) over a `size` x `size` kernel, zero
    padding, same grid out (default weights 1/size^2, a box mean)."""
    if size % 2 != 1:
        raise ValueError("size must be odd")
    if weights is None:
        w = np.full((size, size), 1.0 / (size * size))
    else:
        w = np.asarray(weights, dtype=np.float64)
        if w.shape != (size, size):
            raise ValueError(f"weights must be {size} x {size}")
    kernel = w.reshape(-1)

    def conv(block):
        return _windows(block, size) @ kernel + bias

    schema = "ts timestamp, values array<double>"
    n_lat, n_lon = grid.n_lat, grid.n_lon
    return _spread(frames).mapInArrow(
        lambda it: _frame_batches(it, n_lat, n_lon, conv, None), schema
    )


def default_filters(layers: int, size: int = 5) -> list[tuple[str, float, np.ndarray]]:
    """Filters (name, bias, one kernel per layer): the mean level of all layers, the change from
    the oldest to the newest, and the newest layer's detail against its surroundings."""
    n = size * size
    change, detail = np.zeros((2, layers, size, size))
    change[0], change[-1] = 1 / n, -1 / n
    detail[0] = -1 / n
    detail[0, size // 2, size // 2] += 1
    return [("level", 0.0, np.full((layers, size, size), 1 / (layers * n))), ("change", 0.0, change), ("detail", 0.0, detail)]


def history_feature_maps(
    frames: DataFrame,
    origins: DataFrame,
    history: Branch,
    filters: Sequence[tuple[str, float, np.ndarray]],
    grid: GridSpec = DEFAULT_GRID,
    time: TimeSpec = DEFAULT_TIME,
) -> DataFrame:
    """One map per origin and filter: the bias plus all history layers under their kernels,
    zero outside the grid.  Layer 0 is the frame at the origin; origins that lack a layer drop out.

    Origins are grouped by day, and a frame goes to the days whose origins can need it, so a
    group's size is set by the frame step and the history's length."""
    step, day = history.stride * time.slot_minutes * 60, 86400
    plans = []
    for name, bias, kernels in filters:
        kernels = np.asarray(kernels, dtype=np.float64)
        if kernels.shape != (history.length, kernels.shape[-1], kernels.shape[-1]) or kernels.shape[-1] % 2 != 1:
            raise ValueError(f"filter {name} needs {history.length} square kernels of odd size")
        # layers under one kernel are added first and convolved once
        distinct, which = np.unique(kernels.reshape(history.length, -1), axis=0, return_inverse=True)
        plans.append((name, bias, kernels.shape[-1], [(k, np.flatnonzero(which.ravel() == i)) for i, k in enumerate(distinct) if k.any()]))

    def of_day(frames: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        at = {t: i for i, t in enumerate(frames["at"])}
        maps = np.array(frames["values"].tolist(), dtype=np.float64).reshape(-1, grid.n_lat, grid.n_lon)
        rows = []
        for origin, t in zip(origins["origin"], origins["at"], strict=True):
            layers = [at.get(t - i * step) for i in range(history.length)]
            if None in layers:
                continue
            layers = np.array(layers)
            for name, bias, size, parts in plans:
                out = np.full((grid.n_lat, grid.n_lon), bias)
                for kernel, used in parts:
                    out += (_windows(maps[layers[used]].sum(axis=0)[None], size) @ kernel)[0]
                rows.append((origin, name, out.ravel()))
        return pd.DataFrame(rows, columns=["origin", "filter", "values"])

    seconds = F.unix_seconds("ts")
    days = F.sequence(F.floor(seconds / day), F.floor((seconds + (history.length - 1) * step) / day))
    dealt = frames.select(seconds.alias("at"), "values", F.explode(days).alias("day"))
    seconds = F.unix_seconds("origin")
    wanted = origins.select("origin", seconds.alias("at"), F.floor(seconds / day).alias("day")).distinct()
    return dealt.groupBy("day").cogroup(wanted.groupBy("day")).applyInPandas(of_day, "origin timestamp, filter string, values array<double>")
