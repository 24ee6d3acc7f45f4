"""Column expressions for times: observation stamps, slots, spines and lead labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def observation_time(date_int: Column, hhmm: Column) -> Column:
    """Integer YYYYMMDD plus unpadded HHMM (5 is 00:05, 1230 is 12:30) as a UTC timestamp."""
    d = date_int.cast("int")
    t = hhmm.cast("int")
    return F.make_timestamp(
        F.floor(d / 10000).cast("int"),
        F.pmod(F.floor(d / 100), F.lit(100)).cast("int"),
        F.pmod(d, F.lit(100)).cast("int"),
        F.floor(t / 100).cast("int"),
        F.pmod(t, F.lit(100)).cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )


def slot_index(ts: Column, slot_minutes: int) -> Column:
    """Whole slots since the epoch (exact only for times on the slot grid)."""
    return F.floor(F.unix_seconds(ts) / (60 * slot_minutes)).cast("long")


def on_slot(ts: Column, slot_minutes: int) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(60 * slot_minutes)) == 0


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    if isinstance(minutes, int):
        minutes = F.lit(minutes)
    return F.timestamp_seconds(F.unix_seconds(ts) + minutes.cast("long") * 60)


def slot_spine(bounds: DataFrame, start: str, end: str, slot_minutes: int) -> DataFrame:
    """Every slot from `start` to `end` inclusive, for each row of `bounds`.

    Days are exploded first and slots within each day second, so no single array ever
    holds the whole span; the extra columns of `bounds` are kept.
    """
    per_day = 1440 // slot_minutes
    days = bounds.withColumn(
        "_day", F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end))))
    )
    slots = days.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))))
    ts = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.col("_day"))) + F.col("_i") * (60 * slot_minutes))
    out = slots.withColumn("ts", ts).where((F.col("ts") >= F.col(start)) & (F.col("ts") <= F.col(end)))
    return out.drop("_day", "_i")


def to_utc(value) -> dt.datetime | None:
    """Python datetime or ISO string as a naive UTC datetime (None stays None)."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(to_utc(value).isoformat(sep=" ")))
