"""Tests for reading and writing CSV exports."""

from __future__ import annotations

from datetime import datetime
from itertools import product
from math import inf, nan

from pyspark.sql import functions as F

from loadswing.sources.csv_reader import (
    get_accepted_readings,
    parse_files,
    read_exports,
    get_rejected_lines,
)
from loadswing.sources.csv_writer import read_export, unpack_exports, write_export
from loadswing.sources.tables import READING_SCHEMA, read_table
from tests.helpers import assert_same_rows, run_reference_sql, make_df

# Synthetic CSV lines, most deliberately malformed, mapped to their reject reason (None if valid).
LINES = {
    '2025-03-09 02:30:00.25," a ""b"", c",+7,1.5E1': None,
    'NA,"null",N/A,-inf': None,
    "2025-03-03 00:00:00,A,1": "bad_fields",
    '2025-03-03 00:00:00,"A,1,2': "bad_fields",
    '2025-03-03 00:00:00,"A"B,1,2': "bad_fields",
    "Local_time,Unit,RunNumber,MWSEL": "bad_time",
    "2025-02-29 00:00:00,A,1,2": "bad_time",
    "2025-03-03,A,1,2": "bad_time",
    ",A,1.0,2": "bad_run",
    ",A,9223372036854775808,x": "bad_run",
    ",A,1, 2": "bad_load",
    ",A,1,2f": "bad_load",
    ",A,1,Infinity": "bad_load",
}


def test_lines_are_accepted_or_rejected_with_first_error(strained, tmp_path):
    text = "\r\n".join(["\ufeffLocal_Time,UNIT,RunNumber,MWSEL", "", *LINES])
    (tmp_path / "plant.csv").write_bytes(text.encode())
    lines = read_exports(strained, str(tmp_path)).drop("file_id", "file_name")
    expected_readings = [
        (3, datetime(2025, 3, 9, 2, 30, 0, 250000), ' a "b", c', 7, 15.0, None),
        (4, None, None, None, None, None),
    ]
    assert_same_rows(get_accepted_readings(lines), expected_readings)
    expected_rejects = [
        (line_no, LINES[line], line)
        for line_no, line in enumerate(LINES, 3)
        if LINES[line]
    ]
    assert_same_rows(get_rejected_lines(lines), expected_rejects)


def test_long_quoted_field_is_preserved_in_extras(spark, tmp_path):
    field = '"' + 'a,"" ' * 50_000 + '"'
    (tmp_path / "long.csv").write_text(
        f"Note,Local_time,Unit,RunNumber,MWSEL\n{field},,A,1,2"
    )
    assert get_accepted_readings(read_exports(spark, str(tmp_path))).first().extras == {
        "Note": 'a," ' * 50_000
    }


def test_files_read_in_blocks_match_reference_sql(spark, awkward_fleet, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    export_dir = str(tmp_path / "with space")
    unpack_exports(read_table(spark, awkward_fleet, "csv_exports"), export_dir)
    lines = read_exports(session, export_dir, whole_file_bytes=2000).drop(
        "file_name", "extras"
    )
    assert_same_rows(
        get_accepted_readings(lines), run_reference_sql("csv_ingest", awkward_fleet)
    )
    assert_same_rows(
        get_rejected_lines(lines), run_reference_sql("csv_rejects", awkward_fleet)
    )


def test_bare_carriage_return_is_not_a_line_terminator_at_any_file_size(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    for file_id, (bom, line_ending) in enumerate(
        product(["", "\ufeff"], ["\r", "\r\n"])
    ):
        text = f"{bom}Local_time,Unit,RunNumber,MWSEL\r\n,é,1,5\r\n,A,1,6{line_ending}"
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    for whole_file_bytes in (0, 1000):
        lines = read_exports(session, str(tmp_path), whole_file_bytes).drop("file_name")
        assert_same_rows(
            get_rejected_lines(lines),
            [(file_id, 3, "bad_load", ",A,1,6\r") for file_id in (0, 2)],
        )
        assert get_accepted_readings(lines).count() == 6


def test_large_files_split_across_tasks_match_reference_sql(spark, awkward_fleet):
    files = read_table(spark, awkward_fleet, "csv_exports").select(
        "file_id", "csv_text"
    )
    lines = parse_files(files, whole_file_bytes=2000).drop("extras")
    assert_same_rows(
        get_accepted_readings(lines), run_reference_sql("csv_ingest", awkward_fleet)
    )
    assert_same_rows(
        get_rejected_lines(lines), run_reference_sql("csv_rejects", awkward_fleet)
    )


def test_export_round_trips_with_both_readers(strained, tmp_path):
    texts = ["".join(chars) for chars in product(' ",\\#\té\0\ufeff', repeat=3)]
    times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 0, 0, 0, 1),
    ]
    loads = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e7]
    rows = [
        (n, times[n % 3], text, -(2**63), loads[n % 4], text)
        for n, text in enumerate(texts)
    ]
    readings = make_df(strained, rows, f"{READING_SCHEMA}, remark string")
    (tmp_path / "unrelated.txt").touch()
    write_export(readings.withColumn("unit", F.lit("replaced later")), str(tmp_path))
    path = write_export(readings, str(tmp_path))
    assert (tmp_path / "unrelated.txt").exists()
    assert sorted(read_export(strained, path, readings.schema).collect()) == rows
    columns = ("bigint(extras.reading_id)", *readings.columns[1:-1], "extras.remark")
    assert (
        sorted(
            get_accepted_readings(read_exports(strained, path))
            .selectExpr(*columns)
            .collect()
        )
        == rows
    )


def test_export_matches_expected_csv_format(spark, tmp_path):
    rows = [(1, datetime(2025, 3, 3), "a\r\nb", 1, 2.5), (2, None, "", None, nan)]
    rows += [(3, datetime(2025, 3, 3, 0, 0, 0, 500), 'a"b', 1, inf)]
    write_export(make_df(spark, rows, READING_SCHEMA).coalesce(1), str(tmp_path))
    (file,) = (tmp_path / "csv_export").glob("*.csv")
    assert file.read_text().splitlines() == [
        "Local_time,Unit,RunNumber,MWSEL,reading_id",
        "2025-03-03 00:00:00,a  b,1,2.5,1",
        ",,,,2",
        '2025-03-03 00:00:00.0005,"a""b",1,,3',
    ]
