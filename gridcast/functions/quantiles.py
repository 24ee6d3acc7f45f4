"""Exact quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so one large group (a production run, a long period) can exhaust a task.  Here equal
values are counted first, in parts of a fixed size: left to itself, Spark sizes them by compressed
bytes, and sorted measurements compress well.  The counts are dealt by group and value into ranges,
and each range learns how many values of its groups stand in those before it.  So it is known
which ranges hold the wanted ranks; only they are sorted, and the values are picked.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize
from gridcast.sources.tables import dealt, join_dealt

#: Different values of all groups that one range holds.
RANGE_VALUES = 250_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group of non-null `keys`, the value at 0-based position (n - 1) * p of the sorted
    non-null `value`s, interpolating linearly between neighbours (NumPy's default).

    Returns `keys`, ``_n`` (the non-null count) and one column per entry of `probs`.
    Groups without a non-null value are absent."""
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v")).dropna(subset=keys)
    counts = materialize(dealt(values, *keys, "_v", part_rows=2 * RANGE_VALUES).groupBy(*keys, "_v").agg(F.count("*").alias("_c")))
    ranges = counts.count() // RANGE_VALUES + 1
    # stored, because the number of a row's partition must stay the same for both uses
    ranged = materialize(counts.repartitionByRange(ranges, *keys, "_v").withColumn("_part", F.spark_partition_id()))

    # one row per group and partition that holds a piece of it
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_held"))
    pieces = pieces.select(
        *keys,
        "_part",
        F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy(*keys)).alias("_n"),
        "_held",
    )
    positions = [(F.col("_n") - 1) * float(p) for p in probs.values()]
    wanted = [(F.floor(at) < F.col("_before") + F.col("_held")) & (F.ceil(at) >= F.col("_before")) for at in positions]
    pieces = pieces.where(functools.reduce(operator.or_, wanted)).drop("_held")
    # the window takes the parts of the join as they are
    inside = Window.partitionBy("_piece", *keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = join_dealt(ranged, pieces, [*keys, "_part"], parts=ranges, number="_piece")
    ranked = found.withColumn("_end", F.col("_before") + F.sum("_c").over(inside))

    def at_rank(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    picked = []
    for i, position in enumerate(positions):
        picked += [at_rank(F.floor(position)).alias(f"_low{i}"), at_rank(F.ceil(position)).alias(f"_high{i}")]
    found = ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *picked)

    def between(i: int, p: float):
        position = (F.col("_n") - 1) * float(p)
        return F.col(f"_low{i}") + (position - F.floor(position)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))

    return found.select(*keys, "_n", *[between(i, p).alias(name) for i, (name, p) in enumerate(probs.items())])
