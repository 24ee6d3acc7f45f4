"""Joins whose plan follows a measured size, and classes of linked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import materialize

#: Tables of up to this many narrow rows are sent to every executor.
BROADCAST_ROWS = 200_000


def join_small(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "left") -> DataFrame:
    """Join a narrow table that is usually small: it is stored and counted first, broadcast
    if the count allows, and otherwise joined by a shuffle that adaptive execution can
    split at hot keys."""
    right = materialize(right)
    small = right.count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


def stored_by(rows: DataFrame, column: str) -> DataFrame:
    """Store rows dealt by a column, so that joins on it move only their other side."""
    spark = rows.sparkSession
    n, adaptive = (spark.conf.get(f"spark.sql.{name}") for name in ("shuffle.partitions", "adaptive.enabled"))
    # an adaptive plan doesn't tell the stored table how its rows are dealt
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(rows.repartition(int(n), column))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def linked_classes(links: DataFrame) -> DataFrame:
    """Classes of ids connected by links.

    `links` has columns a and b.  Returns (id, class_id) for every id in a link; class_id is
    the smallest id that can be reached.  Each round hands every id the smallest class among
    its neighbours and then follows that class's own class, so the rounds grow with the
    logarithm of a chain's length.  All of it is joins and aggregations; hubs are
    pre-aggregated before each shuffle."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    classes = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("class_id")))
    while True:
        near = both.join(classes.select(F.col("id").alias("b"), "class_id"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class_id").alias("near"))
        lower = classes.join(near, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        # the old class learns of the new one as well, so whole classes move at once
        moved = lower.where("class_id < old").groupBy(F.col("old").alias("id")).agg(F.min("class_id").alias("moved"))
        lower = lower.join(moved, "id", "left").select("id", "old", F.least("class_id", "moved").alias("class_id"))
        parents = lower.select(F.col("id").alias("class_id"), F.col("class_id").alias("parent"))
        after = materialize(lower.join(parents, "class_id", "left").select("id", "old", F.least("class_id", "parent").alias("class_id")))
        changed = after.where("class_id < old").limit(1).count()
        classes = after.select("id", "class_id")
        if not changed:
            return classes
