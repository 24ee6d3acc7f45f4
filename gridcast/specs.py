"""Frozen settings shared by every operator: the grid, the time step and the sample layout.

Defaults describe the North American electron-content maps this library was built for:
latitude 15..89 step 1 (75 rows) by longitude -110..34 step 2 (73 columns), one frame every
5 minutes, forecasts every 10 minutes.  Every operator takes these as arguments, so any
regular latitude/longitude grid and any slot length work.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GridSpec:
    """A regular latitude/longitude grid stored row-major (latitude rows, longitude columns)."""

    lat_min: float = 15.0
    lat_step: float = 1.0
    n_lat: int = 75
    lon_min: float = -110.0
    lon_step: float = 2.0
    n_lon: int = 73

    @property
    def lat_max(self) -> float:
        return self.lat_min + self.lat_step * (self.n_lat - 1)

    @property
    def lon_max(self) -> float:
        return self.lon_min + self.lon_step * (self.n_lon - 1)

    @property
    def n_cells(self) -> int:
        return self.n_lat * self.n_lon


@dataclass(frozen=True)
class TimeSpec:
    """Slot length of the frame series and step between forecast leads, in minutes."""

    slot_minutes: int = 5
    lead_minutes: int = 10

    @property
    def slots_per_day(self) -> int:
        return 1440 // self.slot_minutes


@dataclass(frozen=True)
class Branch:
    """One history (or target) stack: `length` frames `stride` slots apart."""

    name: str
    stride: int
    length: int
    on: bool = True


@dataclass(frozen=True)
class SampleSpec:
    """Layout of one training sample: three history branches, a target stack and batching."""

    closeness: Branch = field(default_factory=lambda: Branch("closeness", 2, 72, True))
    period: Branch = field(default_factory=lambda: Branch("period", 12, 72, True))
    trend: Branch = field(default_factory=lambda: Branch("trend", 36, 8, False))
    target: Branch = field(default_factory=lambda: Branch("target", 2, 24, True))
    batch: int = 64
    origin_stride: int = 2

    @property
    def history(self) -> tuple[Branch, ...]:
        return (self.closeness, self.period, self.trend)

    @property
    def driver_lookback(self) -> int:
        """Driver rows per sample: trend stride times trend length, even with trend off."""
        return self.trend.stride * self.trend.length


DEFAULT_GRID = GridSpec()
DEFAULT_TIME = TimeSpec()
DEFAULT_SAMPLES = SampleSpec()

# Solar-wind driver columns, in the order the models consume them.
DRIVER_COLUMNS = ("b_y", "b_z", "v_x", "n_p")

# Storm-activity bands of the hourly Dst index, half-open [lo, hi) in nT.
ACTIVITY_BANDS = ((-20, 20), (-50, -20), (-100, -50), (-500, -100))

# Default loss-weight rules: inclusive latitude ranges and their weight; later rules win.
DEFAULT_LAT_WEIGHT_RULES = ((45.0, 70.0, 2.0), (80.0, 90.0, 2.0))

# Hyperparameter tokens packed into a run name, each followed by an integer.
RUN_NAME_INT_TOKENS = (
    "batch", "epoch", "resnet", "nresfltr", "nfltr", "of", "otec", "cf",
    "csl", "pf", "psl", "tf", "tsl", "gs", "ks",
)
