"""Session helpers: UTC time semantics and the shared folder for lineage cuts and stream state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; day partitions and hour truncation depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder; only a local-mode session without one gets a private
    temporary folder (a cluster must name a folder every executor can reach)."""
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        conf = tempfile.mkdtemp(prefix="gridcast-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Write `df` once to the reliable checkpoint folder and continue from the copy.

    Used where several passes read the same expensive intermediate: the passes then read
    the stored rows instead of recomputing the upstream joins, and a lost executor costs
    a re-read rather than a recomputation from the raw tables.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for this job's state.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a private temporary folder; a cluster session must
    name a shared folder, since executors can be lost and their local disks with them.
    """
    base = checkpoint_base(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def build_session(app: str = "gridcast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, adaptive execution, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (staging), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def ship_by_value(module) -> None:
    """Send this module's functions to Python workers by value, so executors need not have
    the package installed (the driver owns the session and its environment)."""
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under `path` on its (Hadoop) file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [x.getPath().toString() for x in found if x.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder on its (Hadoop) file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
