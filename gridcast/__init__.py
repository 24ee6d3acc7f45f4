"""gridcast: prepare, forecast and verify gridded time series as Spark DataFrame operators."""

from gridcast.specs import (
    DEFAULT_GRID,
    DEFAULT_SAMPLES,
    DEFAULT_TIME,
    Branch,
    GridSpec,
    SampleSpec,
    TimeSpec,
)

__all__ = [
    "DEFAULT_GRID",
    "DEFAULT_SAMPLES",
    "DEFAULT_TIME",
    "Branch",
    "GridSpec",
    "SampleSpec",
    "TimeSpec",
]
