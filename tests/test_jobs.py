"""Tests for the batch jobs: stored output and recovery after a failure."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loadswing import count_cycles
from loadswing.cli import main
from loadswing.jobs import cycle_analysis
from loadswing.jobs.backfill import backfill_days
from loadswing.jobs.curation import CorrectedReadingsTable, write_clean_readings
from loadswing.jobs.events_table import open_events_table
from loadswing.jobs.history import write_lifetime_history
from loadswing.jobs.refresh import WeeklyRefresh
from loadswing.jobs.retention import retire_events
from loadswing.operators.cleaning import clean
from loadswing.operators.summaries import summarize_events
from loadswing.sources import stored as stored_tables
from loadswing.sources.csv_writer import unpack_exports
from loadswing.sources.stored import (
    BatchLog,
    PartitionOverwriteTable,
    replace_database_table,
)
from loadswing.sources.tables import read_readings, read_table, read_units
from tests.helpers import (
    START,
    assert_same_rows,
    make_readings,
    run_reference_sql,
    make_df,
)


def data_files(folder: Path) -> set[Path]:
    return set(folder.glob("*.parquet"))


def stop(*_, **__):
    raise RuntimeError("stopped")


def test_second_write_overwrites_first(spark, tmp_path):
    for unit in ("first", "second"):
        readings = make_readings(spark, {unit: [0, 100, 0, 100]})
        events = cycle_analysis.write_events(readings, str(tmp_path))
        summary = cycle_analysis.write_summary(readings, str(tmp_path))
        cycle_analysis.publish_results(events, summary)
    assert_same_rows(events.select("unit"), [("second",)] * 4)
    assert_same_rows(summary, [("second", 1, 2, 0, 0, 0, 0)])
    assert_same_rows(spark.table("cycle_events"), events.collect())
    assert_same_rows(spark.table("cycle_summary"), summary.collect())


def test_jdbc_write_serializes_maps_as_json(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda self, *args: calls.append((self._df, args))
    )
    replace_database_table(
        spark.sql("SELECT map('a', 'b') AS extras"), "jdbc:none", "events"
    )
    ((written_df, jdbc_args),) = calls
    assert jdbc_args[:3] == ("jdbc:none", "events", "overwrite")
    assert_same_rows(written_df, [('{"a":"b"}',)])


def test_analysis_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    exports = tmp_path / "exports"
    output = str(tmp_path / "output")
    exports.mkdir()
    # The last line is deliberately malformed so that it gets quarantined.
    (exports / "a.csv").write_text(
        "Local_time,Unit,RunNumber,MWSEL\n,A,1,0\n,A,1,100\n,,1,5\nbad"
    )
    cycle_analysis.analyze_exports(spark, str(exports), output)

    (exports / "b.csv").write_text(
        "MWSEL,Shift,RunNumber,Unit,Local_Time\n0,late,1,A,\n100,,1,A,"
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(cycle_analysis, "summarize_events", stop)
        cycle_analysis.analyze_exports(spark, str(exports), output)
    cycle_analysis.analyze_exports(spark, str(exports), output)

    assert_same_rows(
        spark.read.parquet(f"{output}/cycle_summary"), [("A", 1, 2, 0, 0, 0, 0, 4)]
    )
    events = spark.read.parquet(f"{output}/cycle_events")
    assert events.count() == 5
    assert events.filter("cycle_type = 1").first().extras == {"Shift": "late"}
    quarantine = spark.read.parquet(f"{output}/csv_lines/table=quarantine")
    assert_same_rows(
        quarantine.select("file_name", "line_no", "raw_line"), [("a.csv", 5, "bad")]
    )


def test_every_reading_is_kept_or_quarantined(session, awkward_fleet, tmp_path):
    readings = read_readings(session, awkward_fleet)
    valid_readings = write_clean_readings(readings, str(tmp_path))
    quarantine = session.read.parquet(str(tmp_path / "reading_quarantine"))
    output_ids = valid_readings.select("reading_id").union(
        quarantine.select("reading_id")
    )
    assert_same_rows(output_ids, readings.select("reading_id").collect())
    reasons = {
        "missing_unit",
        "missing_run",
        "missing_time",
        "missing_load",
        "superseded",
    }
    assert {row.reason for row in quarantine.collect()} == reasons
    assert clean(valid_readings).count() == valid_readings.count()


def test_cleaning_rejects_invalid_schema(spark, tmp_path):
    readings = (
        make_readings(spark, {"A": [1]}).drop("unit").withColumn("mwsel", F.lit("1"))
    )
    with pytest.raises(
        ValueError, match="unit must be string but is missing; mwsel .* is string"
    ):
        write_clean_readings(readings, str(tmp_path))


def test_merging_fixes_is_idempotent_and_independent_of_batching(
    spark, awkward_fleet, tmp_path
):
    fixes = read_table(spark, awkward_fleet, "reading_fixes")
    table = CorrectedReadingsTable(spark, str(tmp_path))
    readings = clean(read_readings(spark, awkward_fleet))
    table.start_from(readings)
    for batch_id in (1, 0, 1):
        table.merge(
            fixes.filter(F.col("fix_id") % 2 == batch_id), batch_name=str(batch_id)
        )
    expected = run_reference_sql("merge_reading_fixes", awkward_fleet)
    assert_same_rows(table.read(), expected)
    table.start_from(readings)
    assert_same_rows(table.read(), expected)
    quarantine = spark.read.parquet(str(tmp_path / "fix_quarantine")).collect()
    assert len({row.fix_id for row in quarantine}) == len(quarantine)
    assert {row.reason for row in quarantine} == {
        "missing_key",
        "unknown_kind",
        "missing_load",
    }


def test_revision_interrupted_during_publish_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = PartitionOverwriteTable(
        spark, str(tmp_path / "table"), "amount int, part int", "part"
    )
    table.replace(make_df(spark, [(10, 1), (20, 2), (30, 3)], table.schema))

    def increment_part_1_and_drop_part_2(existing_df):
        return existing_df.filter("part = 1").withColumn("amount", F.col("amount") + 1)

    def delete_partition_and_fail(*_):
        for file in data_files(tmp_path / "table" / "part=1"):
            file.unlink()
        stop()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PartitionOverwriteTable, "_overwrite", delete_partition_and_fail)
        table.revise(["1", "2"], increment_part_1_and_drop_part_2, change_id=7)
    assert_same_rows(table.read(), [(11, 1), (30, 3)])
    assert_same_rows(table.read(["2", "3"]), [(30, 3)])
    table.revise(["1", "2"], increment_part_1_and_drop_part_2, change_id=7)
    assert_same_rows(spark.read.parquet(table.path), [(11, 1), (30, 3)])


def test_refresh_resumes_from_first_incomplete_week(spark, awkward_fleet, tmp_path):
    readings = read_readings(spark, awkward_fleet)
    applied_weeks = []

    class FailingRefresh(WeeklyRefresh):
        def apply_batch(self, batch, week):
            super().apply_batch(batch, week)
            applied_weeks.append(week)
            if len(applied_weeks) == 2:
                stop()

    refresh = FailingRefresh(spark, str(tmp_path), readings.schema)
    with pytest.raises(RuntimeError):
        refresh.catch_up(readings)
    refresh.catch_up(readings)
    summary = refresh.catch_up(readings)
    weeks = sorted(set(applied_weeks))
    assert applied_weeks == weeks[:2] + weeks[1:]
    assert_same_rows(
        summary, run_reference_sql("incremental_summary_refresh", awkward_fleet)
    )
    assert_same_rows(
        refresh.current_events(), run_reference_sql("detect_cycles", awkward_fleet)
    )

    count_before_vacuum = refresh.versions.read().count()
    refresh.vacuum()
    assert refresh.versions.read().count() < count_before_vacuum
    main(["publish", str(tmp_path)])
    assert_same_rows(
        spark.table("cycle_events"), run_reference_sql("detect_cycles", awkward_fleet)
    )


def test_refresh_writes_only_new_rows_and_two_preceding_rows(spark, tmp_path):
    readings = make_readings(
        spark, {"idle": [1] * 50, "busy": [0, 100, 0, 100], "new": [5], None: [7]}
    )
    week = F.when(F.col("reading_id") < 53, "2025-03-03").otherwise("2025-03-10")
    readings = readings.withColumn("received_at", week.cast("timestamp_ntz"))
    WeeklyRefresh(spark, str(tmp_path), readings.schema).catch_up(readings)
    week1_counts, week2_counts = (
        dict(spark.read.parquet(str(version)).groupBy("unit").count().collect())
        for version in sorted(
            (tmp_path / "cycle_event_versions").glob("event_version=*")
        )
    )
    assert (week1_counts, week2_counts) == (
        {"idle": 50, "busy": 3},
        {"busy": 3, "new": 1, None: 1},
    )
    with pytest.raises(ValueError, match="not stored by event_day"):
        backfill_days(readings, str(tmp_path), date(2025, 3, 3), date(2025, 3, 3))


def test_rows_read_per_refresh_do_not_grow_with_run_length(spark, tmp_path, opened):
    # 100 readings per week; the one at offset 90 arrives a week late.
    week = F.expr("reading_id div 100 + int(reading_id % 100 = 90)")
    received_date = F.lit(START.date()) + 7 * week.cast("int")
    readings = make_readings(spark, {"stand": [0, 100, 0, 100, 50] * 200}).filter(
        week < 10
    )
    readings = readings.withColumn("received_at", received_date.cast("timestamp_ntz"))
    refresh = WeeklyRefresh(spark, str(tmp_path), readings.schema)
    rows_read = []
    for first_week, last_week in [(0, 0), (1, 1), (2, 7), (8, 8), (9, 9)]:
        opened.clear()
        batch = readings.filter(week.between(first_week, last_week))
        refresh.apply_batch(batch, START.date() + timedelta(weeks=last_week))
        files = (file for folder in opened for file in folder.rglob("*.parquet"))
        rows_read.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert 0 < rows_read[-1] <= 1.1 * rows_read[1]
    counts = refresh.current_summary().drop("batches", "last_batch")
    assert_same_rows(counts, count_cycles(readings).collect())


def test_backfill_repairs_events_table_written_by_analysis(
    spark, awkward_fleet, tmp_path
):
    readings = read_readings(spark, awkward_fleet)
    days = (date(2025, 3, 17), date(2025, 3, 19))
    in_range = F.col("local_time").cast("date").between(*days)
    corrupted = readings.withColumn(
        "remark", F.when(in_range, "spoilt").otherwise(F.col("remark"))
    )
    cycle_analysis.analyze_readings(corrupted, str(tmp_path))
    backfilled = {f"event_day={days[0] + timedelta(days=n)}" for n in range(3)}
    other_partitions = [
        day
        for day in (tmp_path / "cycle_events").glob("event_day=*")
        if day.name not in backfilled
    ]
    old_files = list(map(data_files, other_partitions))

    backfill_days(readings, str(tmp_path), *days)
    assert (
        old_files
        and all(old_files)
        and list(map(data_files, other_partitions)) == old_files
    )
    events = spark.read.parquet(str(tmp_path / "cycle_events")).drop("event_day")
    assert_same_rows(events, run_reference_sql("detect_cycles", awkward_fleet))
    with pytest.raises(ValueError, match="not stored by first_batch"):
        WeeklyRefresh(spark, str(tmp_path), readings.schema)


def test_backfill_rejects_table_not_partitioned_by_event_day(spark, tmp_path):
    readings = make_readings(spark, {"A": [1, 2]})
    readings.write.parquet(str(tmp_path / "cycle_events"))
    with pytest.raises(ValueError, match="not stored by event_day"):
        backfill_days(readings, str(tmp_path), date(2025, 3, 3), date(2025, 3, 3))


def test_retention_is_resumable_and_preserves_counts(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    output = str(tmp_path)
    cutoff = datetime(2030, 1, 1)
    graded = cycle_analysis.write_events(read_readings(spark, awkward_fleet), output)
    graded = graded.filter(F.isnotnull("cycle_type")).count()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PartitionOverwriteTable, "_overwrite", stop)
        retire_events(spark, output, cutoff)
    retire_events(spark, output, cutoff)
    old_files = set(tmp_path.rglob("*.parquet"))
    retained = retire_events(spark, output, cutoff)
    summary = run_reference_sql("cycle_summary", awkward_fleet)
    assert set(tmp_path.rglob("*.parquet")) == old_files
    assert_same_rows(summarize_events(retained), summary)
    assert spark.read.parquet(
        open_events_table(spark, output).path
    ).count() == graded + len(summary)


def test_every_row_is_written_to_history_or_quarantined(spark, awkward_fleet, tmp_path):
    exports = str(tmp_path / "exports")
    readings = read_readings(spark, awkward_fleet)
    unpack_exports(read_table(spark, awkward_fleet, "csv_exports"), exports)
    write_lifetime_history(
        exports, readings, read_units(spark, awkward_fleet), str(tmp_path)
    )
    history, quarantine = (
        spark.read.parquet(str(tmp_path / table)).select(
            "reading_id", "file_id", "line_no"
        )
        for table in ("reading_history", "history_quarantine")
    )
    csv_keys = [
        (None, row.file_id, row.line_no)
        for row in run_reference_sql("parsed_lines", awkward_fleet)
    ]
    live_keys = [(row.reading_id, None, None) for row in readings.collect()]
    assert_same_rows(history.union(quarantine), csv_keys + live_keys)


def test_interrupted_compaction_completes_on_retry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_BATCH_FOLDERS", 2)
    log = BatchLog(spark, str(tmp_path), "n int, part int, batch bigint", "part")
    original_overwrite = BatchLog._overwrite
    for batch in range(3):
        log.append(
            make_df(spark, [(batch, 1), (batch, 2 + batch)], "n int, part int"), batch
        )

    def delete_batch_and_fail(table, *args, **kwargs):
        if table.partition == "batch":
            for file in data_files(tmp_path / "part=1" / "batch=0"):
                file.unlink()
            stop()
        original_overwrite(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(BatchLog, "_overwrite", delete_batch_and_fail)
        log.compact(["1", "2"], next_batch=3)
    log.compact(["1", "2"], next_batch=3)
    assert_same_rows(
        log.read(), [*((n, 1, 2) for n in range(3)), *((n, 2 + n, n) for n in range(3))]
    )


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, awkward_fleet, tmp_path
):
    readings = read_readings(spark, awkward_fleet)
    events_dir = tmp_path / "cycle_events"
    backfill_days(readings, str(tmp_path), date(2025, 3, 16), date(2025, 3, 20))
    other_partitions = [
        events_dir / "event_day=2025-03-16",
        events_dir / "event_day=2025-03-20",
    ]
    old_files = list(map(data_files, other_partitions))

    filtered = readings.filter("date(local_time) != '2025-03-19'")
    backfilled = backfill_days(
        filtered, str(tmp_path), date(2025, 3, 17), date(2025, 3, 19)
    )
    assert all(old_files) and list(map(data_files, other_partitions)) == old_files
    expected = filtered.filter("date(local_time) BETWEEN '2025-03-17' AND '2025-03-19'")
    assert_same_rows(
        backfilled.select("reading_id"), expected.select("reading_id").collect()
    )
    with pytest.raises(ValueError, match="before the first"):
        backfill_days(readings, str(tmp_path), date(2025, 3, 2), date(2025, 3, 1))
