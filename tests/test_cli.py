"""Smoke tests checking that each CLI command runs and writes its output table."""

from __future__ import annotations

import pytest

from loadswing.cli import main
from loadswing.sources.synthetic import generate_readings
from loadswing.sources.tables import read_units
from tests.helpers import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_generate_analyze_observe_and_publish(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "csv_export")
    output_dir = str(tmp_path)
    main(["generate", output_dir])
    main(["analyze", export_dir, output_dir])
    main(["observe", export_dir, "--min-peak", "5"])
    stdout_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert {"|U1|1|1|0|0|0|0|120|", "|U1|2|1|0|0|0|0|120|", "|U1|1|0|0|0|0|"} <= set(
        stdout_lines
    )
    main(["publish", output_dir])
    assert spark.table("cycle_events").count() == 240


def test_synthetic_readings_match_reference_sql(strained, awkward_fleet):
    generated_df = generate_readings(read_units(strained, awkward_fleet))
    assert_same_rows(generated_df, run_reference_sql("ramp_readings", awkward_fleet))


@pytest.mark.parametrize(
    ("commands", "table"),
    [
        (["export {tables} {out}", "watch {out}/csv_export {out}"], "manifest"),
        (
            ["clean {tables} {out}", "fix {tables}/reading_fixes.parquet {out} one"],
            "applied_fixes",
        ),
        (["archive {tables} {out} --tolerance-mw 5"], "reading_archive"),
        (["backfill {tables} {out} 2025-03-16 2025-03-17"], "cycle_events"),
        (["annotate {tables} {out}", "retire {out} 2025-03-17"], "cycle_events"),
        (["reconcile {tables} {out}"], "relabelled_readings"),
        (
            ["generate {out}", "history {out}/csv_export {tables} {out}"],
            "lifetime_cycles",
        ),
        (["stream {tables} {out} sessions --files-per-batch 1"], "operating_sessions"),
        (["query {tables} start_types --output {out}"], "start_types"),
    ],
)
def test_command_writes_output_table(spark, awkward_fleet, tmp_path, commands, table):
    for command in commands:
        main(
            [arg.format(tables=awkward_fleet, out=tmp_path) for arg in command.split()]
        )
    assert not spark.read.parquet(str(tmp_path / table)).isEmpty()
