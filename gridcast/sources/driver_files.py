"""Solar-wind drivers from CSV files with the header ``datetime,By,Bz,Vx,Np``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_lit
from gridcast.session import use_utc
from gridcast.specs import DRIVER_COLUMNS

CSV_COLUMNS = ("datetime", "By", "Bz", "Vx", "Np")
_NUMBER = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)\s*$"


def driver_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV row under `path`: obs_ts and the drivers, its file, and whether it is readable.

    An empty field is a missing value.  A row is unreadable when its time is missing or
    malformed, a field is no number, or it has too few or too many fields."""
    use_utc(spark)
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS) + ", _broken string"
    raw = spark.read.schema(schema).csv(path, header=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_broken", recursiveFileLookup=True)

    def number(c: str) -> Column:
        return F.when(F.col(c).rlike(_NUMBER), F.trim(c).try_cast("double"))

    fields = list(zip(CSV_COLUMNS[1:], DRIVER_COLUMNS, strict=True))
    readable = F.col("_broken").isNull() & F.col("datetime").try_cast("timestamp").isNotNull()
    for c, _ in fields:
        readable = readable & (F.col(c).isNull() | number(c).isNotNull())
    return raw.select(
        F.col("datetime").try_cast("timestamp").alias("obs_ts"), *[number(c).alias(name) for c, name in fields],
        F.col("_metadata.file_path").alias("file_name"), F.coalesce("_broken", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in CSV_COLUMNS])).alias("line"),
        readable.alias("readable"),
    )


def import_driver_files(spark: SparkSession, path: str, start=None, end=None, quarantine: str | None = None) -> DataFrame:
    """Driver rows with start <= obs_ts <= end as they stand in the files: repeats, infinities
    and times off the slot grid stay.  Unreadable rows are left out; `quarantine` names a new
    folder that keeps them with their file names."""
    lines = driver_lines(spark, path)
    if quarantine is not None:
        lines.where(~F.col("readable")).select("file_name", "line").write.parquet(quarantine)
    rows = lines.where("readable")
    if start is not None:
        rows = rows.where(F.col("obs_ts") >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("obs_ts") <= ts_lit(end))
    return rows.select("obs_ts", *DRIVER_COLUMNS)
