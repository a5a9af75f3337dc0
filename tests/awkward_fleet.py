"""A small synthetic test fleet covering every data quality issue the input tables may contain."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_UNITS = (*"ABCDEFGH", "a", " A", "", "NA", "Å-1", "😀", "\uffff", 'x,"y\\')
# Just before a daylight-saving gap, and before midnights that end a week or a backfilled range.
_STARTS = (
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 16, 23, 45),
    datetime(2025, 3, 19, 23, 50),
    datetime(2025, 3, 23, 23, 40),
)
_REMARKS = ("", ' a,"b" \\', "two\r\nlines", "点検 " * 7000, "#", "NA")
_TYPES = {
    "int": pa.int32(),
    "id": pa.int64(),
    "time": pa.timestamp("us"),
    "text": pa.string(),
}


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    readings = _generate_readings(rng)
    reading_keys = [reading[1:4] for reading in readings]
    tables = {
        "load_readings": (
            "reading_id:id local_time:time unit:text run_number:id mwsel "
            "received_at:time remark:text",
            readings,
        ),
        "csv_exports": (
            "file_id:id file_name:text landed_at:time csv_text:text",
            _generate_exports(rng, readings),
        ),
        "reading_fixes": (
            "fix_id:id issued_at:time local_time:time unit:text run_number:id fix_kind:text mwsel",
            _with_duplicates(rng, _generate_corrections(rng, reading_keys)),
        ),
        "load_steps": (
            "step_id:id local_time:time unit:text run_number:id step_kw:id",
            _with_duplicates(rng, _generate_steps(rng, reading_keys)),
        ),
        "plant_units": (
            "unit:text site_id:id unit_model:text rated_mw ramp_limit "
            "cycle_allowance:id rule_id:id",
            _generate_units(rng),
        ),
        "unit_log": (
            "entry_id:id local_time:time unit:text run_number:id entry_kind:text entry_text:text",
            _with_duplicates(rng, _generate_log(rng, reading_keys)),
        ),
        "dip_reviews": (
            "review_id:id reading_id:id reviewed_at:time verdict:text",
            _generate_verdicts(rng, readings),
        ),
        "cycle_rules": (
            "rule_id:id rule_name:text frame_rows:int rise_z fall_z min_peak",
            [
                (1, "standard", 6, 0.1, -0.05, 20.0),
                (2, "pairs", 2, 0.137, -0.071, -5.0),
                (3, "too short", 1, 0.1, -0.05, 20.0),
                (4, "long", 19, 0.613, -0.613, 60.0),
                (5, "standard again", 6, 0.1, -0.05, 20.0),
                (-6, "crossed", 4, -0.21, 0.33, 0.0),
            ],
        ),
        "events": ("event_id:id ts:time user_id:id value", _generate_events(rng)),
    }
    for name, (columns, rows) in tables.items():
        fields = [column.partition(":") for column in columns.split()]
        schema = pa.schema(
            [
                (field, _TYPES.get(type_name, pa.float64()))
                for field, _, type_name in fields
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _maybe_replace(
    rng: Random, value: object, *replacements: object, chance: float = 0.03
) -> object:
    return rng.choice(replacements or [None]) if rng.random() < chance else value


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _loads(rng: Random) -> Iterator[float]:
    """Yield an infinite load series of noisy plateaus, flatlines, ramps and oscillations."""
    while True:
        level, length = round(rng.uniform(10, 130), 2), rng.randint(1, 14)
        partial_load = round(level * rng.random(), 2)
        low = rng.choice([0.0, 0.0, -0.4, level / 4, level / 2, partial_load])
        yield from rng.choice(
            [
                [round(level + rng.gauss(0, 1), 2) for _ in range(length)],
                [level] * length,
                [round(level + 3.17 * step, 2) for step in range(length)],
                [level, low] * (length // 2),
                [level, low, level + 1.5, low],
            ]
        )


def _generate_readings(rng: Random) -> list[tuple]:
    runs = [
        (unit, run, rng.choice([1, 2, 25, 40, 60]))
        for unit in _UNITS
        for run in (1, 2, -3)
    ]
    runs += [("A", 2**62, 700), *(("B", run, 3) for run in range(10, 40))]
    rows = []
    for unit, run, size in runs:
        time = rng.choice(_STARTS) + timedelta(minutes=rng.randint(0, 12))
        interval_seconds = rng.choice([4.000001, 30, 60, 60, 300])
        for _, load in zip(range(size), _loads(rng)):
            for delivery in range(_maybe_replace(rng, 1, 2, 3, 12)):
                reported_load = _maybe_replace(
                    rng, load + delivery % 2, None, nan, inf, -inf
                )
                received_at = time + timedelta(
                    hours=_maybe_replace(rng, 0, 1, 30, 200, chance=0.1)
                )
                remark = _maybe_replace(rng, None, *_REMARKS)
                reading_key = (
                    _maybe_replace(rng, value, chance=0.02)
                    for value in (time, unit, run)
                )
                rows.append((*reading_key, reported_load, received_at, remark))
            time += timedelta(
                seconds=_maybe_replace(rng, interval_seconds, 600, 601, 1800, 1801, 0.5)
            )
    for n in range(4):
        rows.append(
            (datetime(1969, 12, 31, 23, 50 + n, 30), "C", 9, 25.0 * n, _STARTS[0], None)
        )
    rows += [
        (_STARTS[0], "D", 9, None, _STARTS[0], None),
        (None, "E", 9, 50.0, _STARTS[0], None),
    ]
    rng.shuffle(rows)
    return [(n - 5, *row) for n, row in enumerate(rows)]


def _generate_exports(rng: Random, readings: list[tuple]) -> list[tuple]:
    """Generate CSV exports of the readings, including deliberately malformed lines."""
    headers = [
        "Local_time,Unit,RunNumber,MWSEL",
        "\ufeffLOCAL_TIME,unit,RunNumber,MWSEL",
        'MWSEL,"Note, free",Unit,"RunNumber",Local_Time,unit,unit',
        "Local_time,Unit,RunNumber,Load",
        'Local_time,Unit,RunNumber,"MWSEL',
    ]
    edge_cases = [
        "",
        "NA",
        '"null"',
        " 1",
        "+7",
        "1.",
        ".5e1",
        "1e999",
        "-inf",
        "Inf",
        "0x1",
        "1d",
    ]
    edge_cases += [
        "٣",
        'a"b',
        '"a""b"',
        '"open',
        "a,b",
        str(2**63),
        "2025-02-30 00:00:00",
    ]
    edge_cases += ["a\rb", "1\u2028"]
    edge_cases += [
        "2025-03-01T00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:00.1234567",
    ]
    texts = [
        None,
        "",
        "\n",
        headers[0],
        f"\n{headers[0]}\n",
        f"{headers[0]}\r\n,,,\r\n\r\n,,,1\r",
    ]
    for file_idx in range(20):
        header = headers[file_idx % 3 if file_idx < 18 else file_idx - 15]
        lines = [header]
        for _, time, unit, run, load, *_ in readings[file_idx::20]:
            unit = '"' + (unit or "").replace('"', '""') + '"'
            values = [time, unit, run, load]
            values = (
                [load, "x", unit, run, time, "y", "z"] if "Note" in header else values
            )
            fields = ("" if value is None else str(value) for value in values)
            line = ",".join(_maybe_replace(rng, field, *edge_cases) for field in fields)
            lines += _maybe_replace(
                rng, [line], [line, line], [header], [""], [line[:22]]
            )
        texts.append(rng.choice(["\n", "\r\n"]).join(lines + [""] * (file_idx % 2)))
    files = [(f"in/{n // 2}.csv", _STARTS[0], text) for n, text in enumerate(texts)]
    return [(20 - n, *file) for n, file in enumerate(_with_duplicates(rng, files))]


def _generate_corrections(rng: Random, reading_keys: list[tuple]) -> list[tuple]:
    target_keys = rng.sample(reading_keys, 150) + [
        (_STARTS[0] + timedelta(days=2), "new", 1)
    ]
    kinds = ["upsert", "upsert", "upsert", "delete", "pending", "Delete", None]
    return [
        (
            n,
            rng.choice([None, *_STARTS]),
            *rng.choice(target_keys),
            rng.choice(kinds),
            _maybe_replace(
                rng, round(rng.uniform(0, 120), 2), None, nan, inf, chance=0.2
            ),
        )
        for n in range(400)
    ]


def _generate_steps(rng: Random, reading_keys: list[tuple]) -> list[tuple]:
    return [
        (
            n,
            *rng.choice(reading_keys),
            _maybe_replace(rng, rng.randint(-60, 55) * 1000, None, -(2**63)),
        )
        for n in range(500)
    ]


def _generate_units(rng: Random) -> list[tuple]:
    def sample_value(*valid_values: float) -> float | None:
        return _maybe_replace(
            rng, rng.choice(valid_values), None, 0.0, -1.0, nan, inf, chance=0.25
        )

    return [("A", 1, "M1", 100.0, 3.17, 10, 4)] + [
        (
            unit,
            rng.choice([1, 1, 1, 2, 2, None]),
            rng.choice(["M1", "M1", "m1", None]),
            sample_value(60.0, 100.0),
            sample_value(3.17, 20.0),
            rng.choice([None, 0, 3, 10]),
            rng.choice([None, 1, 2, 3, 4, -6, 99]),
        )
        for unit in (*_UNITS[1:-1], "idle")
    ]


def _generate_log(rng: Random, reading_keys: list[tuple]) -> list[tuple]:
    kinds = ["trip", "trip", " TRIP ", "Overhaul ", "trip\n", "remark", None]
    delays = [
        timedelta(0),
        timedelta(minutes=10),
        timedelta(hours=24),
        timedelta(days=-30),
    ]
    return [
        (n, time and time + rng.choice(delays), unit, run, rng.choice(kinds), "")
        for n, (time, unit, run) in enumerate(rng.choices(reading_keys, k=90))
    ]


def _generate_verdicts(rng: Random, readings: list[tuple]) -> list[tuple]:
    verdicts = ["real", "sensor", "?", None]
    return [
        (n, rng.choice(readings)[0], _STARTS[0], rng.choice(verdicts))
        for n in range(1500)
    ]


def _generate_events(rng: Random) -> list[tuple]:
    events = []
    for n, value in zip(range(400), _loads(rng)):
        time = _maybe_replace(rng, _STARTS[0] + timedelta(minutes=n // 4))
        event = (
            n // 2,
            time,
            _maybe_replace(rng, n // 150),
            _maybe_replace(rng, value, None, nan, -inf),
        )
        events += [event] * _maybe_replace(rng, 1, 2, 5, 6, 7, 30, chance=0.2)
    return events
