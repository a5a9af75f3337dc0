"""Time series column mappings and cycle detection thresholds."""

from __future__ import annotations

from dataclasses import dataclass

RUN_KEYS = ("unit", "run_number")


@dataclass(frozen=True)
class Series:
    """Column mapping for a time series table.

    Rows are partitioned into series by `keys` and ordered by `time`, then `tiebreakers`, nulls
    last. Tables are unordered, so the order of rows that tie on all of these is nondeterministic.
    """

    keys: tuple[str, ...] = RUN_KEYS
    time: str = "local_time"
    value: str = "mwsel"
    tiebreakers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a series needs at least one key column")

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.tiebreakers)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.keys, *self.order, self.value)))


@dataclass(frozen=True)
class CycleRules:
    """Cycle detector settings.

    Each reading's z-score is computed over a window of `frame_rows` rows ending at the current row.
    The reading is rising if the z-score exceeds `rise_z` and falling if it is below `fall_z`. Only
    drops from a peak above `min_peak` are graded.
    """

    frame_rows: int = 6
    rise_z: float = 0.1
    fall_z: float = -0.05
    min_peak: float = 20.0

    def __post_init__(self) -> None:
        if self.frame_rows < 2:
            raise ValueError("a frame needs at least two rows to have a deviation")


# Raw readings can share a timestamp, so `reading_id` breaks ties. Clean readings have no ties.
RAW_READINGS = Series(tiebreakers=("reading_id",))
CLEAN_READINGS = Series()
STANDARD_RULES = CycleRules()
