"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (a file or a dataset folder)."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def dealt(df: DataFrame, *keys: str, part_rows: int = 250_000) -> DataFrame:
    """`df` hashed by `keys` into parts of about `part_rows` rows, however large it is.

    For grouping by keys that seldom repeat: without it, each task first gathers all groups of its
    share of the files, and that share is measured in compressed bytes."""
    return df.repartition(parts_of(df, part_rows), *keys)


def parts_of(df: DataFrame, part_rows: int = 250_000) -> int:
    """How many parts `dealt` makes of `df`."""
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n // part_rows, min(cores, n // 10_000)) + 1


def join_dealt(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner", parts: int | None = None, number: str | None = None) -> DataFrame:
    """`rows` joined with `other` by `keys` in parts whose size doesn't depend on that of the tables.

    Both sides are dealt and sorted by one number made of all keys; the keys themselves are then
    compared as ranges of one value, since Spark would deal both sides anew by keys it finds equal.
    `parts` defaults to those of :func:`dealt`.  The number stays in the column `number`, if given:
    rows grouped by it and the keys are not shuffled again."""
    parts, hashed = parts or parts_of(rows), F.xxhash64(*keys)
    left = rows.select("*", hashed.alias("_key")).repartition(parts, "_key")
    added = [c for c in other.columns if c not in keys]
    right = other.select(hashed.alias("_other"), *[F.col(k).alias(f"_other_{k}") for k in keys], *added).repartition(parts, "_other")
    same = F.col("_key") == F.col("_other")
    for k in keys:
        same &= F.col(k).between(F.col(f"_other_{k}"), F.col(f"_other_{k}"))
    return left.join(right, same, how).select(*rows.columns, *added, *([F.col("_key").alias(number)] if number else []))


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", **options) -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it holds.

    Dynamic partition overwrite makes the write idempotent: rerunning a job over
    overlapping days replaces those days and leaves the others alone.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).format(fmt).options(**options).save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def stored(df: DataFrame, path: str, partition_cols) -> DataFrame:
    """Write `df` as :func:`write_partitioned` does and return all rows that `path` then holds."""
    write_partitioned(df, path, partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
