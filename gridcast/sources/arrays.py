"""Binary grid arrays (``.npy``): bulk import with time and kind taken from the path, and
export of frames into one folder per day.

Stored arrays follow ``YYYYMMDD/YYYYMMDD.HHMM[_kind].npy``; ``_pred``, ``_close`` and the
like name the kind, no suffix means an observed frame, and a file without a time (such
as a mask) has a null time.  Files are read as binary records by many tasks at once and
decoded with NumPy inside each task; pickled objects are refused.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import sys

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_lit
from gridcast.session import ship_by_value, subfolders

ARRAY_SCHEMA = "path string, ts timestamp, kind string, shape array<int>, values array<double>"

ship_by_value(sys.modules[__name__])


def _decode(batches):
    for pdf in batches:
        shapes, values = [], []
        for content in pdf["content"]:
            a = np.load(io.BytesIO(bytes(content)), allow_pickle=False)
            shapes.append([int(x) for x in a.shape])
            values.append(np.asarray(a, dtype=np.float64).ravel(order="C"))
        yield pd.DataFrame({"path": pdf["path"], "shape": shapes, "values": values})


def day_folders(spark: SparkSession, path: str, first: str, last: str) -> list[str]:
    """Folders directly under `path` that are named by a day from `first` to `last` (YYYYMMDD)."""
    found = (os.path.basename(p) for p in subfolders(spark, path))
    return sorted(os.path.join(path, day) for day in found if re.fullmatch("[0-9]{8}", day) and first <= day <= last)


def read_array_files(spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """One row per ``.npy`` file under `path`: its time and kind from the name, its shape
    and its elements in row-major order (NaN elements become null).

    With `start` or `end` (UTC, both included), only arrays with a time in between are read, and
    only the folders of these days are looked into; `path` then holds one folder per day."""
    folders = [path]
    if start or end:
        folders = day_folders(spark, path, f"{start or dt.datetime.min:%Y%m%d}".zfill(8), f"{end or dt.datetime.max:%Y%m%d}")
        if not folders:
            return spark.createDataFrame([], ARRAY_SCHEMA)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.npy").option("recursiveFileLookup", "true").load(folders)
    dec = files.select("path", "content").mapInPandas(_decode, "path string, shape array<int>, values array<double>")
    name = F.regexp_extract("path", r"([^/]+)\.npy$", 1)
    stamp = F.regexp_extract(name, r"^([0-9]{8}\.[0-9]{4})", 1)
    kind = F.regexp_extract(name, r"^[0-9]{8}\.[0-9]{4}_([A-Za-z]+)$", 1)
    ts = F.when(stamp != "", F.to_timestamp(stamp, "yyyyMMdd.HHmm"))
    kind = F.when(stamp == "", name).when(kind == "", F.lit("frame")).otherwise(kind)
    out = dec.select(
        "path", ts.alias("ts"), kind.alias("kind"), "shape",
        F.transform("values", lambda x: F.when(~F.isnan(x), x)).alias("values"),
    )
    out = out.where(F.col("ts") >= ts_lit(start)) if start else out
    return out.where(F.col("ts") <= ts_lit(end)) if end else out


def _write_partition(rows, folder: str, n_lat: int, n_lon: int, kind: str | None):
    files, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    for r in rows:
        ts = r["ts"]
        day = ts.strftime("%Y%m%d")
        suffix = f"_{kind}" if kind else ""
        files.create_dir(f"{root}/{day}", recursive=True)
        arr = np.array([np.nan if v is None else v for v in r["values"]], dtype=np.float64).reshape(n_lat, n_lon)
        content = io.BytesIO()
        np.save(content, arr, allow_pickle=False)
        with files.open_output_stream(f"{root}/{day}/{day}.{ts.strftime('%H%M')}{suffix}.npy") as out:
            out.write(content.getvalue())


def write_npy_frames(frames: DataFrame, folder: str, n_lat: int = 75, n_lon: int = 73, kind: str | None = None) -> None:
    """Export (ts, values) frames as ``folder/YYYYMMDD/YYYYMMDD.HHMM[_kind].npy`` arrays,
    written by the tasks holding them into a folder, given as a path or URI, that every
    executor can reach."""
    frames.select("ts", "values").foreachPartition(lambda rows: _write_partition(rows, folder, n_lat, n_lon, kind))
