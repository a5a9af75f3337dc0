"""Test reports on small synthetic datasets against hand-computed results for boundary cases."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from math import nan

import pyarrow.parquet as pq
import pytest

from loadswing.plans import all_queries
from loadswing.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, assert_same_rows, minute

TABLE_SCHEMAS = {
    **SCHEMAS,
    "plant_units": (
        "unit string, site_id bigint, unit_model string, rated_mw double, ramp_limit double, "
        "cycle_allowance bigint, rule_id bigint"
    ),
    "cycle_rules": "rule_id bigint, frame_rows int, rise_z double, fall_z double, min_peak double",
    "reading_fixes": (
        "fix_id bigint, issued_at timestamp_ntz, local_time timestamp_ntz, unit string, "
        "run_number bigint, fix_kind string, mwsel double"
    ),
    "load_steps": (
        "step_id bigint, local_time timestamp_ntz, unit string, run_number bigint, step_kw bigint"
    ),
    "dip_reviews": "review_id bigint, reading_id bigint, verdict string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}
HEADER = "Local_time,Unit,RunNumber,MWSEL"
MINUTES_PER_DAY = 24 * 60
MICROSECOND_IN_MINUTES = 1 / 60_000_000

# The third reading in each series is graded 1.0 (full cycle), 0.75, 0.75, 0.1 and 0, respectively.
FULL_DROP = [0, 100, 0, 100]
DEEP_DROP = [50, 100, 20, 100]
STALE_ZERO = [0, 100, 40, 100]
HALF_DROP = [50, 100, 50, 100]
SLIGHT_DROP = [95, 100, 90, 100]
# The third reading is graded 0.5, and the fifth 1.0 (full cycle).
TWO_DROPS = [50, 100, 40, 100, 0, 100]

RULES = [
    (1, 6, 0.1, -0.05, 20),
    (2, 6, 0.1, -0.05, 19),
    (3, 1, 0, 0, 0),
    (4, 2, 0.1, -0.05, 20),
]


def run(
    unit_name: str | None,
    loads: Sequence,
    number: int | None = 1,
    start: float = 0,
    at: Sequence = (),
) -> list[tuple]:
    """Build a run's readings at the minute offsets in `at`, or one minute apart from `start`."""
    offsets = at or [start + i for i in range(len(loads))]
    timestamps = [None if offset is None else minute(offset) for offset in offsets]
    return [
        (ts, unit_name, number, load)
        for ts, load in zip(timestamps, loads, strict=True)
    ]


def unit(
    name, site=None, model=None, rated=None, ramp=None, allowance=None, rule=None
) -> tuple:
    return name, site, model, rated, ramp, allowance, rule


def fleet(*runs: list[tuple], **tables: list[tuple]) -> dict[str, list[tuple]]:
    """Build the input tables, giving readings sequential IDs and a received time of minute 60."""
    rows = [(i, *reading, minute(60), None) for i, reading in enumerate(sum(runs, []))]
    return {"load_readings": rows, **tables}


# Drops for A, B and C are exactly 120 seconds apart. The gap from C to D is one microsecond
# longer, and E is at a different site.
SHARED_DROPS = fleet(
    *(
        run(name, FULL_DROP, start=start)
        for name, start in zip("ABCDE", (0, 2, 4, 6 + MICROSECOND_IN_MINUTES, 0))
    ),
    plant_units=[*(unit(name, site=1) for name in "ABCD"), unit("E", site=2)],
)

CASES = {
    "turning_points": (
        fleet(run("A", [50, 100, 90, 0, 100, 110])),
        [
            (2, "A", 1, minute(2), 1, "peak", 100.0, None, 1),
            (3, "A", 1, minute(3), 2, "trough", 0.0, -100.0, 3),
            (5, "A", 1, minute(5), 3, "peak", 110.0, 110.0, 5),
        ],
    ),
    "trend_stretches": (
        fleet(run("A", [50, 100, 90, None, 0], at=[0, 1, 500, 501, None])),
        [
            ("A", 1, 1, 0, 1, minute(0), minute(0), 0.0),
            ("A", 1, 2, 1, 2, minute(1), minute(500), -10.0),
            ("A", 1, 3, 0, 1, minute(501), minute(501), None),
            ("A", 1, 4, -1, 1, None, None, 0.0),
        ],
    ),
    "cycle_catalog": (
        fleet(run("A", TWO_DROPS)),
        [
            ("A", 1, 0, 1, minute(0), minute(0), None, 50.0, 0, True, None, None),
            ("A", 1, 1, 2, minute(1), minute(2), 100.0, 40.0, 1, True, 0.6, 0.5),
            ("A", 1, 2, 2, minute(3), minute(4), 100.0, 0.0, 1, True, 1.0, 1.0),
            ("A", 1, 3, 1, minute(5), minute(5), 100.0, 100.0, 0, False, None, None),
        ],
    ),
    "deepest_cycles": (
        fleet(
            *(run("A", DEEP_DROP, run_number) for run_number in (1, 2)),
            run("A", [100, 200, 40, 200], 3),
            run("A", [50, 100, -10, 100], 4),
            *(run("A", HALF_DROP, run_number) for run_number in (6, 5)),
        ),
        [
            ("A", 1, 4, 14, minute(2), 100.0, -10.0, 1.1, 0.75),
            ("A", 2, 3, 10, minute(2), 200.0, 40.0, 0.8, 0.75),
            ("A", 3, 1, 2, minute(2), 100.0, 20.0, 0.8, 0.75),
            ("A", 4, 2, 6, minute(2), 100.0, 20.0, 0.8, 0.75),
            ("A", 5, 6, 18, minute(2), 100.0, 50.0, 0.5, 0.1),
        ],
    ),
    "grading_outcomes": (
        fleet(
            run("A", HALF_DROP),
            run("A", [10, 20, 0, 20], 2),
            run("A", [50, 100, 0, 100, 110], 3),
            run("A", [50, 100, None, 120], 4),
        ),
        [
            ("A", "graded", 1, 0),
            ("A", "low_peak", 1, 1),
            ("A", "slow_recovery", 1, 1),
            ("A", "no_trough", 1, 0),
            ("A", "still_open", 4, 0),
        ],
    ),
    "rule_sweep": (
        fleet(run("low", [10, 20, 0, 20]), run("stale", STALE_ZERO), cycle_rules=RULES),
        [
            (1, "low", 1, 1, 0, 0, 0, 0),
            (2, "low", 1, 2, 0, 0, 0, 0),
            (4, "low", 1, 1, 0, 0, 0, 0),
            (1, "stale", 1, 1, 1, 0, 0, 0),
            (2, "stale", 1, 1, 1, 0, 0, 0),
            (4, "stale", 1, 1, 0, 1, 0, 0),
        ],
    ),
    "unit_rule_summary": (
        fleet(
            *(run(name, STALE_ZERO) for name in "ABCD"),
            plant_units=[unit("A", rule=4), unit("B", rule=3), unit("C", rule=9)],
            cycle_rules=RULES,
        ),
        [
            ("A", 1, 4, 1, 0, 1, 0, 0),
            *((name, 1, None, 1, 1, 0, 0, 0) for name in "BCD"),
        ],
    ),
    "time_frame_summary": (
        fleet(
            run("in", STALE_ZERO, at=[0, 4, 5, 6]),
            run("out", STALE_ZERO, at=[-MICROSECOND_IN_MINUTES, 4, 5, 6]),
        ),
        [("in", 1, 1, 1, 0, 0, 0), ("out", 1, 1, 0, 1, 0, 0)],
    ),
    "other_signal_cycles": (
        fleet(
            events=[
                *(
                    (n, minute(n), 1, value)
                    for n, value in [(3, 100), (1, 0), (2, 100), (3, 0)]
                ),
                *[(4, None, 2, nan)] * 2,
                (5, minute(0), None, 7),
            ]
        ),
        [(1, 4, 2, 0, 0, 0, 0), (2, 2, 1, 0, 0, 0, 0)],
    ),
    "series_order": (
        fleet(
            run("a", [0] * 3, at=[1, None, 1]),
            run(None, [0]),
            run("a", [0], None),
            run("B", [0]),
        ),
        [
            (5, "B", 1, minute(0), 1, 1),
            (0, "a", 1, minute(1), 2, 1),
            (2, "a", 1, minute(1), 3, 2),
            (1, "a", 1, None, 4, 3),
            (4, "a", None, minute(0), 5, None),
            (3, None, 1, minute(0), 6, None),
        ],
    ),
    "reading_quality_report": (
        fleet(
            run("A", [125, 125.5, nan], at=[0, 0, None]),
            run("A", [-1], None, start=-MICROSECOND_IN_MINUTES),
            run(None, [500, 500], at=[0, 0]),
            plant_units=[unit("A", rated=100)],
        ),
        [("A", True, 4, 1, 1, 1, 1, 1, 1, 1), (None, False, 2, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "summary_changes_after_fixes": (
        fleet(
            run("A", FULL_DROP),
            run("B", FULL_DROP),
            reading_fixes=[
                (1, minute(9), minute(2), "A", 1, "upsert", 40),
                (2, minute(8), minute(2), "A", 1, "delete", None),
                (3, minute(9), minute(2), "B", 1, "pending", 40),
            ],
        ),
        [("A", 1, 1.0, 1, 0), ("A", 1, 0.75, 0, 1)],
    ),
    "assign_missing_runs": (
        fleet(
            run("A", [1] * 3, None, at=[10, 19.5, 30 + MICROSECOND_IN_MINUTES]),
            *(
                run("A", [None], run_number, start)
                for run_number, start in [(3, 0), (2, 0), (1, 20)]
            ),
        ),
        [
            (0, "A", minute(10), 2, -600.0),
            (1, "A", minute(19.5), 1, 30.0),
            (2, "A", minute(30 + MICROSECOND_IN_MINUTES), None, None),
        ],
    ),
    "overlapping_runs": (
        fleet(
            run("A", [1, 1], 3, at=[0, 10]),
            run("A", [1, 1], 2, at=[10, 20]),
            run("A", [1, 1], 1, at=[12, 13]),
            run("A", [1, 1], 4, at=[20 + MICROSECOND_IN_MINUTES, 30]),
        ),
        [("A", 2, 3, minute(10), minute(10)), ("A", 1, 2, minute(12), minute(13))],
    ),
    "sampling_gaps": (
        fleet(run("A", [0, 0, 0, 0, 5, 7, nan, 4], at=[0, 1, 2, 3, 6, 9.5, 10, 20])),
        [
            ("A", 1, minute(6), minute(9.5), 210.0, 60.0, 2.0),
            ("A", 1, minute(9.5), minute(20), 630.0, 60.0, -3.0),
        ],
    ),
    "stuck_meter_stretches": (
        fleet(
            run("A", [5] * 10 + [6] * 9 + [0] * 10),
            run("B", [7] * 5 + [None] + [7] * 5),
        ),
        [
            ("A", 1, minute(0), minute(9), 10, 5.0),
            ("B", 1, minute(0), minute(10), 10, 7.0),
        ],
    ),
    "despike_readings": (
        fleet(
            run("A", [99, 10, 10, 15.5, 10, 10, 10]),
            run("B", [10, 10, 10, 15, 10, 10, 10]),
        ),
        [
            (0, "A", 1, minute(0), 99.0, False, 99.0),
            (3, "A", 1, minute(3), 15.5, True, 10.0),
            *((n, "A", 1, minute(n), 10.0, False, 10.0) for n in (1, 2, 4, 5, 6)),
            (10, "B", 1, minute(3), 15.0, False, 15.0),
            *(
                (7 + n, "B", 1, minute(n), 10.0, False, 10.0)
                for n in (0, 1, 2, 4, 5, 6)
            ),
        ],
    ),
    "despiked_cycle_summary": (
        fleet(run("A", [50, 100, 100, 0, 100, None, 100, 100]), run("B", DEEP_DROP)),
        [("A", 1, 1, 0, 0, 0, 0, 1, 0, 1), ("B", 1, 1, 1, 0, 0, 0, 0, 1, 1)],
    ),
    "resample_minute_grid": (
        fleet(run("A", [0, 100, 7], at=[0.5, 10.5, 21])),
        [
            *(("A", 1, minute(n), 10.0 * n - 5, True) for n in range(1, 11)),
            ("A", 1, minute(21), 7.0, False),
        ],
    ),
    "chart_extremes": (
        fleet(
            run(
                "A",
                [5, 9, 1, 9, 1, 5, 3],
                at=[0, 1, 2, 3, 4, 15 - MICROSECOND_IN_MINUTES, 15],
            )
        ),
        [
            (0, "A", 1, minute(0), minute(0), 5.0),
            (1, "A", 1, minute(0), minute(1), 9.0),
            (2, "A", 1, minute(0), minute(2), 1.0),
            (5, "A", 1, minute(0), minute(15 - MICROSECOND_IN_MINUTES), 5.0),
            (6, "A", 1, minute(15), minute(15), 3.0),
        ],
    ),
    "setpoint_tracking": (
        fleet(
            run("A", [99, 12, 10, 16]),
            load_steps=[
                (1, minute(1), "A", 1, -5000),
                *[(2, minute(1), "A", 1, 10_000)] * 2,
                (3, minute(3), "A", 1, 10_000),
                (4, None, "A", 1, 99_000),
            ],
        ),
        [("A", 1, 3, 2.0, 4.0)],
    ),
    "order_response_times": (
        fleet(
            run("A", [0, 8, 13, 12, 10, 9, 1]),
            load_steps=[
                (1, minute(0), "A", 1, -5000),
                *[(2, minute(0.5), "A", 1, 10_000)] * 2,
                (3, minute(3), "A", 1, 0),
                (4, minute(5), "A", 1, 1000),
                (5, minute(5), "A", 1, -4000),
                (6, None, "A", 1, 99_000),
            ],
        ),
        [
            (2, "A", 1, "up", 10.0, 4, 30.0, 150.0, 3.0),
            (4, "A", 1, "up", 11.0, 0, None, None, None),
            (5, "A", 1, "down", 7.0, 2, 0.0, None, 6.0),
        ],
    ),
    "cycle_cause_job": (
        fleet(
            *(run(name, FULL_DROP) for name in "ABCD"),
            run("E", FULL_DROP, at=[0, 1, None, None]),
            run("F", FULL_DROP, at=[0, None, None, None]),
            plant_units=[unit(name, site=1) for name in "ABCD"],
            dip_reviews=[
                (1, 2, "sensor"),
                (2, 2, "unsure"),
                (3, 6, "sensor"),
                (4, 6, "real"),
            ],
            unit_log=[
                (n, minute(offset), name, None, " Trip", None)
                for n, (name, offset) in enumerate(
                    zip("ABCEF", (1, 2, 2 + MICROSECOND_IN_MINUTES, 1, 0))
                )
            ],
            load_steps=[
                (1, minute(1), "C", 1, -50_000),
                (2, minute(2), "C", 1, 70_000),
                *[(3, minute(2), "D", 1, -49_999)] * 2,
            ],
        ),
        [
            (2, "A", 1, 1.0, 100.0, 0.0, "meter"),
            (6, "B", 1, 1.0, 100.0, 0.0, "trip"),
            (10, "C", 1, 1.0, 100.0, 50.0, "ordered"),
            (14, "D", 1, 1.0, 100.0, 49.999, "site"),
            (18, "E", 1, 1.0, 100.0, 0.0, "trip"),
            (22, "F", 1, 1.0, 100.0, 0.0, "unexplained"),
        ],
    ),
    "unit_reliability_report": (
        fleet(
            run("A", [5, 5, 0, 5, 5], at=[0, 60, 90, 120, 180]),
            run("A", [5, 5], number=2, at=[150, 240]),
            run("B", [5, 0], at=[0, 120]),
            plant_units=[unit(name) for name in "ABCD"],
            unit_log=[
                (n, minute(offset), name, None, "trip", None)
                for n, name, offset in [
                    (1, "A", 60),
                    (2, "A", 75),
                    *[(3, "B", 60)] * 2,
                    (4, "C", 999),
                ]
            ],
        ),
        [
            ("A", 2, 2, 3.0, 1.0, False, 1.5, 0.25),
            ("B", 1, 1, 1.0, 3.0, True, 1.0, 0.75),
            ("C", 0, 1, 0.0, 0.0, True, 0.0, None),
            ("D", 0, 0, 0.0, 0.0, False, None, None),
        ],
    ),
    "run_profile": (
        fleet(
            run("A", FULL_DROP, at=[0, 10, 12, 22 + MICROSECOND_IN_MINUTES]),
            run("B", [-3]),
        ),
        [
            (
                "A",
                1,
                4,
                minute(0),
                minute(22 + MICROSECOND_IN_MINUTES),
                100.0,
                0.2,
                10.0,
                200.0,
                1,
            ),
            ("B", 1, 1, minute(0), minute(0), -3.0, 0.0, 0.0, 0.0, 0),
        ],
    ),
    "start_types": (
        fleet(
            run("A", [1, 1], at=[0, 60]),
            *(
                run("A", [1], n, start)
                for n, start in enumerate([30, 60, 540, 3420, 3870], 2)
            ),
        ),
        [
            ("A", 1, minute(0), None, "unknown"),
            ("A", 2, minute(30), -0.5, "overlap"),
            ("A", 3, minute(60), 0.0, "hot"),
            ("A", 4, minute(540), 8.0, "warm"),
            ("A", 5, minute(3420), 48.0, "cold"),
            ("A", 6, minute(3870), 7.5, "hot"),
        ],
    ),
    "start_up_times": (
        fleet(
            run("A", [None, 49.9, 50, 80]),
            run("A", [10], 2, start=483),
            run("B", [50]),
            plant_units=[unit("A", rated=100), unit("B", rated=0)],
        ),
        [("A", 1, minute(0), "unknown", 2.0), ("A", 2, minute(483), "warm", None)],
    ),
    "fleet_cycle_rollup": (
        fleet(
            run("A", FULL_DROP),
            run("B", DEEP_DROP),
            run("C", [7]),
            plant_units=[unit("A", site=1, model="gas"), unit("B", site=1)],
        ),
        [
            ("unit", "A", None, None, 1, 2, 0, 0, 0, 0),
            ("unit", "B", None, None, 1, 1, 1, 0, 0, 0),
            ("unit", "C", None, None, 1, 1, 0, 0, 0, 0),
            ("site", None, 1, None, 2, 3, 1, 0, 0, 0),
            ("site", None, None, None, 1, 1, 0, 0, 0, 0),
            ("model", None, None, "gas", 1, 2, 0, 0, 0, 0),
            ("model", None, None, None, 2, 2, 1, 0, 0, 0),
            ("fleet", None, None, None, 3, 4, 1, 0, 0, 0),
        ],
    ),
    "daily_unit_cycles": (
        fleet(
            run("A", FULL_DROP, 1, MINUTES_PER_DAY - 2),
            run("A", HALF_DROP, 2, 7 * MINUTES_PER_DAY),
            run("A", SLIGHT_DROP, 3, 8 * MINUTES_PER_DAY),
        ),
        [
            ("A", minute(0).date(), 1, 0, 0, 0, 0),
            ("A", minute(MINUTES_PER_DAY).date(), 0, 1, 0, 1, 1),
            ("A", minute(7 * MINUTES_PER_DAY).date(), 1, 0, 1, 2, 2),
            ("A", minute(8 * MINUTES_PER_DAY).date(), 1, 0, 0, 1, 2),
        ],
    ),
    "site_load_curve": (
        fleet(
            run("A", [10, 30, 50, 1], at=[0, 5 - MICROSECOND_IN_MINUTES, 5, 15]),
            *(run(name, [100]) for name in "BC"),
            plant_units=[unit("A", site=1), unit("B", site=1), unit("C")],
        ),
        [
            (1, minute(0), 2, 120.0, None),
            (1, minute(5), 1, 50.0, -70.0),
            (1, minute(15), 1, 1.0, None),
        ],
    ),
    "load_band_hours": (
        fleet(
            run(
                "A",
                [-5, 10, 130, 50, 50],
                at=[0, 10, 15, 20, 30 + MICROSECOND_IN_MINUTES],
            ),
            plant_units=[unit("A", rated=100)],
        ),
        [("A", 0, 10 / 60, 0.5), ("A", 1, 5 / 60, 0.25), ("A", 10, 5 / 60, 0.25)],
    ),
    "ramp_limit_breaches": (
        fleet(run("A", [0, 10, 21, 40, 20, 20]), plant_units=[unit("A", ramp=10)]),
        [
            ("A", 1, minute(1), minute(3), "up", 2, 30.0, 19.0),
            ("A", 1, minute(3), minute(4), "down", 1, -20.0, 20.0),
        ],
    ),
    "coincident_drops": (
        SHARED_DROPS,
        [
            (2, 1, "A", minute(2), 1.0, 1, "B"),
            (6, 1, "B", minute(4), 1.0, 2, "A"),
            (10, 1, "C", minute(6), 1.0, 1, "B"),
            (14, 1, "D", minute(8 + MICROSECOND_IN_MINUTES), 1.0, 0, None),
            (18, 2, "E", minute(2), 1.0, 0, None),
        ],
    ),
    "co_cycling_groups": (
        SHARED_DROPS,
        [
            ("A", "A", 3, 1),
            ("B", "A", 3, 2),
            ("C", "A", 3, 1),
            ("D", "D", 1, 0),
            ("E", "E", 1, 0),
        ],
    ),
    "level_crossings": (
        fleet(
            run("A", [5, 30, 10]),
            run("A", [100], 2),
            plant_units=[unit("A", rated=100)],
        ),
        [
            ("A", 1, 10.0, 1, 0),
            ("A", 2, 20.0, 1, 1),
            ("A", 3, 30.0, 1, 1),
            *(("A", level, 10.0 * level, 0, 0) for level in range(4, 11)),
        ],
    ),
    "cycles_since_overhaul": (
        fleet(
            run("A", TWO_DROPS),
            run("A", [7], 2, start=10),
            run("B", HALF_DROP),
            plant_units=[unit("A", allowance=2), unit("B", allowance=2), unit("C")],
            unit_log=[(n, minute(n), "A", None, " Overhaul ", None) for n in (1, 2)],
        ),
        [
            ("A", minute(2), 1, Decimal("2.00"), True),
            ("B", None, 1, Decimal("1.10"), False),
            ("C", None, 0, Decimal("0.00"), None),
        ],
    ),
    "cycles_before_trips": (
        fleet(
            run("A", TWO_DROPS),
            unit_log=[
                (offset, minute(offset), "A", None, "TRIP", None)
                for offset in (0, 4, 4, MINUTES_PER_DAY + 2)
            ],
        ),
        [
            (0, "A", minute(0), 0, 0, 0, None),
            (4, "A", minute(4), 4, 1, 1, 0.6),
            (MINUTES_PER_DAY + 2, "A", minute(MINUTES_PER_DAY + 2), 4, 2, 2, 1.0),
        ],
    ),
    "reconcile_unit_names": (
        fleet(
            *(
                run(name, [1, 1])
                for name in ("ÅH-1", " åh-1", "AH-1", "b", "b ", "\tÅH-1", None)
            ),
            *(run(" åh-1", [1], run_number) for run_number in (2, None)),
            plant_units=[unit("ÅH-1"), unit("B"), unit("b")],
        ),
        [
            ("ÅH-1", "ÅH-1", "exact", 2, 1, 0),
            (" åh-1", "ÅH-1", "repaired", 4, 2, 1),
            ("AH-1", "AH-1", "unknown", 2, 1, 0),
            ("b", "b", "exact", 2, 1, 0),
            ("b ", "b ", "ambiguous", 2, 1, 0),
            ("\tÅH-1", "\tÅH-1", "unknown", 2, 1, 0),
        ],
    ),
    "lifetime_history_job": (
        fleet(
            run("a", [40, 0, 100, nan], at=[2, 2, 3, 3]),
            plant_units=[unit("A")],
            csv_exports=[
                (file_id, "a.csv", minute(9), f"{HEADER}\n{minute(offset)},A ,1,{load}")
                for file_id, (offset, load) in enumerate(
                    [(0, 0), (1, 5), (1, 100), (2, 70)], 8
                )
            ],
        ),
        [("A", 2, 2, minute(0), minute(3), 1, 2, 0, 0, 0, 0)],
    ),
    "trip_log_audit": (
        fleet(
            *(
                run("A", loads, n)
                for n, loads in enumerate([[11, 0], [9, -2], [50, 0, 10, 0]])
            ),
            run("A", [50, 0, 5], 3),
            run("A", [0], 4),
            run("B", [50, 0]),
            plant_units=[unit("A", ramp=10)],
            unit_log=[
                (run_number, None, "A", run_number, " Trip", None)
                for run_number in (0, 0, 2, 5)
            ],
        ),
        [
            ("A", 0, 1, 11.0, minute(1), "sudden", "confirmed"),
            ("A", 1, 0, 9.0, minute(1), "sudden", "unlogged"),
            ("A", 2, 1, 10.0, minute(3), "gradual", "unconfirmed"),
            ("A", 3, 0, 5.0, None, "still_loaded", None),
            ("A", 4, 0, None, None, "never_loaded", None),
            ("A", 5, 1, None, None, "no_readings", "unconfirmed"),
            ("B", 1, 0, 50.0, minute(1), "no_limit", None),
        ],
    ),
    "load_periodicity": (
        fleet(
            run("swings", [0, 3] * 4000),
            run("flat", [5, 5, 5]),
            run("gap", [0, 1, 9, 7, 0], at=[0, 1, 60, 61, 62]),
        ),
        [
            *(("swings", lag, 7999 - lag, (-1.0) ** lag) for lag in range(1, 61)),
            ("flat", 1, 1, None),
            ("gap", 1, 1, 1.0),
            ("gap", 60, 1, -1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(name, data_dir):
        for table, rows in CASES[name][0].items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[table]),
                data_dir / f"{table}.parquet",
            )
        return all_queries()[name](spark, str(data_dir)).collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
