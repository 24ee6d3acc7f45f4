"""Corpus counts of hashes in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import text_slices

_PART = 1 << 14


def binned_counts(rows: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray], bits: int = 20) -> np.ndarray:
    """How often the hashes of all values of a column fall into each of ``2**bits`` bins (by their top bits).

    A bin's count is never below the count of any hash in it.  Each task adds up one table;
    the tables are summed part by part on the executors, so the driver receives one table of
    fixed size whatever the corpus."""

    is_text = dict(rows.dtypes)[column] == "string"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=np.int64)
        for part in text_slices(batches, "value") if is_text else batches:
            spots = (hashes(part.column("value")) >> np.uint64(64 - bits)).astype(np.int64)
            total += np.bincount(spots, minlength=1 << bits)
        if total.any():
            size = np.uint16 if total.max() < 1 << 16 else np.int64
            rows = total.astype(size).reshape(-1, min(_PART, 1 << bits))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        size = min(_PART, 1 << bits)
        total = np.zeros(size, dtype=np.int64)
        for value in table.column("counts").to_pylist():
            total += np.frombuffer(value, dtype=np.uint16 if len(value) == 2 * size else np.int64)
        return pa.table({"part": table.column("part").slice(0, 1), "counts": pa.array([total.tobytes()])})

    kind = "part int, counts binary"
    counted = rows.select(F.col(column).alias("value")).mapInArrow(count, kind)
    out = np.zeros(1 << bits, dtype=np.int64).reshape(-1, min(_PART, 1 << bits))
    for row in counted.groupBy("part").applyInArrow(add, kind).collect():
        out[row["part"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return out.reshape(-1)
