"""Run-name handling: model hyperparameters are packed into underscore-separated tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.specs import RUN_NAME_INT_TOKENS


def run_int_token(run_name: Column, prefix: str) -> Column:
    """The integer after `prefix` in the first token that is `prefix` plus digits only."""
    got = F.regexp_extract(run_name, rf"(?:^|_){prefix}([0-9]+)(?=_|$)", 1)
    return F.when(got != "", got.cast("int"))


def run_flag_token(run_name: Column, prefix: str) -> Column:
    """True for a token `prefix`T, false for `prefix`F, else null."""
    got = F.regexp_extract(run_name, rf"(?:^|_){prefix}([TF])(?=_|$)", 1)
    return F.when(got == "T", F.lit(True)).when(got == "F", F.lit(False))


def run_load_seconds(run_name: Column) -> Column:
    """The last token as a number (training appends the frame-load seconds), else null."""
    last = F.element_at(F.split(run_name, "_"), -1)
    ok = last.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, last.cast("double"))


def run_config_columns(run_name: Column) -> list[Column]:
    """Typed hyperparameter columns parsed from a run name."""
    cols = [run_int_token(run_name, p).alias(p) for p in RUN_NAME_INT_TOKENS]
    cols += [
        run_flag_token(run_name, "exo").alias("exo"),
        run_flag_token(run_name, "nrm").alias("nrm"),
        run_int_token(run_name, "w").alias("w"),
        run_load_seconds(run_name).alias("load_seconds"),
    ]
    return cols


def run_name_from_config(cfg: dict) -> str:
    """Build a run name from hyperparameters, in the token order the catalog parses."""
    parts = ["model"]
    for p in RUN_NAME_INT_TOKENS:
        if cfg.get(p) is not None:
            parts.append(f"{p}{int(cfg[p])}")
    for p in ("exo", "nrm"):
        if cfg.get(p) is not None:
            parts.append(f"{p}{'T' if cfg[p] else 'F'}")
    if cfg.get("w") is not None:
        parts.append(f"w{int(cfg['w'])}")
    if cfg.get("load_seconds") is not None:
        parts.append(str(cfg["load_seconds"]))
    return "_".join(parts)
