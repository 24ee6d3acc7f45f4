"""Raw daily observation text: one line per observation, seven whitespace-separated fields.

``date time mlat mlon tec dlat dlon`` with date YYYYMMDD, time unpadded HHMM (5 is 00:05),
longitude in degrees east 0..360, tec the median electron content (``nan`` when missing)
and the bin sizes.  Files are named ``tec-medFilt-YYYYMMDD.txt``.  Lines may be blank,
truncated or padded with tabs and carriage returns; every line is either parsed or set aside
with a reason, never lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.grid import wrap_longitude
from gridcast.functions.time import observation_time

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PARSED_COLUMNS = ["file_name", "line_no", "ts", "mlat", "mlon", "lon", "value", "dlat", "dlon"]

_WS = "[ \\t\\r\\n\\f]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_NAN = r"^(?i)nan$"


def read_observation_text(spark: SparkSession, path: str) -> DataFrame:
    """Read daily text files into (file_name, line_no, line), with line numbers from 1.

    Each file is read whole by one task (``wholetext``) so that line numbers are exact;
    a daily file is a few megabytes.  Many files read in parallel.
    """
    raw = spark.read.option("wholetext", "true").text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.split(F.col("value"), "\n").alias("_lines"),
    )
    lines = raw.select(
        "file_name", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("pos", "line")
    )
    trailing = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def file_day(file_name: Column) -> Column:
    """The YYYYMMDD date inside a file name, null when it has none or it is not a real day."""
    digits = F.regexp_extract(file_name, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).cast("date")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split and check every line; adds the parsed columns and ``reason`` (null when usable).

    The first failing check names the reason: 'blank', 'field_count', 'not_numeric' (nan is
    accepted in the tec field only) or 'bad_time' (not a real day, hour >= 24, minute >= 60).
    """
    trimmed = F.regexp_replace(F.col("line"), f"^{_WS}+|{_WS}+$", "")
    # Each step is materialised once behind a one-element inline: without that barrier the
    # optimizer inlines the split and the reason into every later use and every pushed
    # filter, re-running the regular expressions per field.
    step = lines.select(*lines.columns, F.inline(F.array(F.struct(F.split(trimmed, f"{_WS}+").alias("_f")))))
    fld = [F.col("_f").getItem(i) for i in range(7)]
    numeric = F.lit(True)
    for i, c in enumerate(fld):
        ok = c.rlike(_NUMBER)
        if i == 4:
            ok = ok | c.rlike(_NAN)
        numeric = numeric & ok
    date_ok = fld[0].rlike(r"^[0-9]{8}$") & F.try_to_timestamp(fld[0], F.lit("yyyyMMdd")).isNotNull()
    clock = fld[1].try_cast("long")  # null when it has too many digits
    time_ok = fld[1].rlike(r"^[0-9]+$") & F.coalesce((clock < 2400) & (F.pmod(clock, F.lit(100)) < 60), F.lit(False))
    blank = (F.size("_f") == 1) & (fld[0] == "")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(F.size("_f") != 7, F.lit("field_count"))
        .when(~numeric, F.lit("not_numeric"))
        .when(~(date_ok & time_ok), F.lit("bad_time"))
    )
    step = step.select(*lines.columns, "_f", F.inline(F.array(F.struct(reason.alias("reason")))))
    good = F.col("reason").isNull()
    mlon = F.when(good, fld[3].cast("double"))
    return step.select(
        *lines.columns,
        "reason",
        F.when(good, observation_time(fld[0].cast("int"), fld[1].cast("int"))).alias("ts"),
        F.when(good, fld[2].cast("double")).alias("mlat"),
        mlon.alias("mlon"),
        wrap_longitude(mlon).alias("lon"),
        F.when(good & ~fld[4].rlike(_NAN), fld[4].cast("double")).alias("value"),
        F.when(good, fld[5].cast("double")).alias("dlat"),
        F.when(good, fld[6].cast("double")).alias("dlon"),
    )


def parse_observations(lines: DataFrame) -> DataFrame:
    """Typed rows of every usable line; nothing is dropped for position or repetition."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every unusable line exactly as stored, with the first reason that applies."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Keep rejected lines aside in a table partitioned by file, replacing reruns' files."""
    from gridcast.sources.tables import write_partitioned

    write_partitioned(quarantine_bad_lines(lines), path, ["file_name"])
