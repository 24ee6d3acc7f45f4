"""Ordered-series building blocks that stay distributed: forward fill and runs of flagged steps.

A window ordered over a whole series puts the series in one task.  These helpers window
only inside blocks (a day, say) and carry values across blocks through a table with one
row per block, so the work spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order: str,
    block: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace each null in `cols` by that column's latest earlier non-null value.

    Rows are ordered by `order` within `keys`; `block` is a coarse column that grows with
    `order` (for example the day of a timestamp).  Columns fill independently and without a
    limit on distance; values before a column's first non-null stay null.
    """
    keys = list(keys)
    cols = list(cols)
    inner = (
        Window.partitionBy(*keys, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = df
    for c in cols:
        out = out.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(inner))
    per_block = df.groupBy(*keys, block).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_blk_{c}") for c in cols]
    )
    across = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys, block, *[F.last(f"_blk_{c}", ignorenulls=True).over(across).alias(f"_carry_{c}") for c in cols]
    )
    out = out.join(carry, keys + [block], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}"))).drop(
            f"_in_{c}", f"_carry_{c}"
        )
    return out


def runs_of(df: DataFrame, k: str, block: str, keys: Sequence[str] = ()) -> DataFrame:
    """Label maximal runs of consecutive integers `k` (per `keys`) with the run's first `k`.

    `df` holds only the flagged steps.  A step starts a run when step k - 1 is absent; every
    step then takes the latest start at or before it.  Adds column ``run_start``.
    """
    keys = list(keys)
    prev = df.select(*keys, (F.col(k) + 1).alias(k)).distinct()
    starts = df.join(prev, keys + [k], "left_anti").select(*keys, k, F.col(k).alias("run_start"))
    labelled = df.join(starts, keys + [k], "left")
    return forward_fill(labelled, ["run_start"], k, block, keys)


def numbered(df: DataFrame, order: str, block: str, name: str) -> DataFrame:
    """Number rows from 0 in `order` (its values distinct); `block` grows with `order`."""
    sizes = df.groupBy(block).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(block, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(block).orderBy(order)) - 1
    return df.withColumn("_inside", inside).join(starts, block).withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")
