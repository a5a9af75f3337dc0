"""Test that streaming jobs produce correct tables regardless of batching and restarts."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadswing import count_cycles
from loadswing.functions.times import interval_literal
from loadswing.sources import stored
from loadswing.sources.tables import read_units, stream_table
from loadswing.streaming.activity import LoadWindowStream, OperatingSessionStream
from loadswing.streaming.cycles import CycleAlertStream, CycleSummaryStream
from loadswing.streaming.ingest import (
    CsvIngestStream,
    DistinctReadingStream,
    LandingFolderStream,
)
from loadswing.streaming.status import UnitStatusStream
from loadswing.streaming.trips import TripContextStream, union_streams
from tests.helpers import (
    assert_same_rows,
    minute,
    make_readings,
    run_reference_sql,
    make_df,
)

JOBS = {
    "stream_cycle_alerts": (CycleAlertStream, ["load_readings"]),
    "stream_cycle_summary": (CycleSummaryStream, ["load_readings"]),
    "stream_csv_ingest": (CsvIngestStream, ["csv_exports"]),
    "stream_distinct_readings": (DistinctReadingStream, ["load_readings"]),
    "stream_load_windows": (LoadWindowStream, ["load_readings"]),
    "stream_operating_sessions": (OperatingSessionStream, ["load_readings"]),
    "stream_unit_status": (UnitStatusStream, ["load_readings"]),
    "stream_trip_context": (TripContextStream, ["load_readings", "unit_log"]),
}
NUM_BATCHES = 3


def run_with_a_stop(spark, name: str, source: str, folder: Path):
    """Run a job on random micro-batches, failing the second once after its writes complete."""
    job_class, tables = JOBS[name]

    def create_job():
        extra_args = (
            [read_units(spark, source)] if job_class is UnitStatusStream else []
        )
        return job_class(spark, str(folder / "output"), *extra_args)

    def read_input_stream():
        streams = [stream_table(spark, str(folder), table) for table in tables]
        return union_streams(*streams) if len(streams) > 1 else streams[0]

    def apply_and_fail(batch_df, batch_id):
        create_job().apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    for batch_idx in range(NUM_BATCHES):
        for table in tables:
            rows = pq.read_table(f"{source}/{table}.parquet")
            batch = rows.filter(
                np.random.default_rng(0).integers(NUM_BATCHES, size=len(rows))
                == batch_idx
            )
            (folder / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(batch, folder / f"{table}.parquet" / f"{batch_idx}.parquet")
        if batch_idx == 1:
            failing_job = create_job()
            failing_job.apply_batch = apply_and_fail
            with pytest.raises(StreamingQueryException, match="stopped"):
                failing_job.catch_up(read_input_stream())
        else:
            create_job().catch_up(read_input_stream())
    return create_job()


@pytest.fixture(scope="module")
def finished(spark, awkward_fleet, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        # Force log compaction during the replayed batch and again during the last batch.
        patch.setattr(stored, "MAX_BATCH_FOLDERS", 1)
        return {
            name: pool.submit(run_with_a_stop, spark, name, awkward_fleet, folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_after_out_of_order_batches_and_restart(
    finished, awkward_fleet, name
):
    assert_same_rows(
        finished[name].result().result(), run_reference_sql(name, awkward_fleet)
    )


def test_loaded_line_counts_match_manifest(finished):
    job = finished["stream_csv_ingest"].result()
    totals = job.result().agg(F.sum("accepted_lines"), F.sum("rejected_lines")).first()
    assert tuple(table.count() for table in job.loaded_lines()) == totals


def test_readings_missing_run_or_timestamp_are_quarantined_once(
    spark, finished, awkward_fleet
):
    job = finished["stream_distinct_readings"].result()
    invalid_rows = run_reference_sql(
        "series_order", awkward_fleet, "run_position IS NULL OR local_time IS NULL"
    )
    quarantine = spark.read.parquet(f"{job.output}/quarantine").select("reading_id")
    assert_same_rows(quarantine, [(row.reading_id,) for row in invalid_rows])


def test_alert_is_raised_then_retracted(spark, tmp_path):
    readings = make_readings(spark, {"A": [50, 100, 0, 100, 110]})
    job = CycleAlertStream(spark, str(tmp_path))
    job.apply_batch(readings.filter("reading_id < 4"), 0)
    assert_same_rows(job.result(), [(2, "A", 1, minute(2), 100.0, 0.0, 1.0, 1.0)])
    job.apply_batch(readings.filter("reading_id = 4"), 1)
    assert job.result().isEmpty()


def test_long_run_recomputes_only_recent_days(spark, tmp_path):
    rng = np.random.default_rng(0)
    loads = {str(unit): rng.choice([0.0, 31.7, 98.3, 103.1], 24) for unit in range(40)}
    loads["peak long ago"] = [50, 200] + [100] * 20 + [60, 100]
    position = F.col("reading_id") % 24
    readings = make_readings(spark, loads).withColumn(
        "local_time",
        F.col("local_time") + interval_literal(timedelta(hours=17)) * position,
    )
    job = CycleSummaryStream(spark, str(tmp_path))
    for batch_id, predicate in enumerate(
        [(position < 18) & (position != 14), position.isin(14, 18, 19, 20)]
    ):
        job.apply_batch(readings.filter(predicate), batch_id)
    recomputed_days = job.detector.absorb(readings.filter(position > 20), 2).days
    assert recomputed_days.select("day").distinct().count() <= 5
    job.apply_batch(readings.filter(position > 20), 2)
    assert_same_rows(job.result(), count_cycles(readings).collect())


def test_logs_are_compacted(finished):
    for name in (
        "stream_cycle_summary",
        "stream_unit_status",
        "stream_distinct_readings",
    ):
        batch_folders = Path(finished[name].result().output).glob("*/*=*/batch=*")
        assert (
            max(Counter(folder.parent for folder in batch_folders).values())
            < NUM_BATCHES
        )


@pytest.mark.parametrize(
    "kind", [CycleSummaryStream, CycleAlertStream, UnitStatusStream]
)
def test_small_batch_after_long_history_avoids_full_table_scans(
    spark, tmp_path, opened, kind
):
    readings = make_readings(
        spark, {str(unit): [50, 100, 0, 100] for unit in range(20)}
    ).withColumn(
        "local_time",
        F.col("local_time")
        + interval_literal(timedelta(days=1)) * F.expr("reading_id div 4"),
    )
    extra_args = [make_df(spark, [], "unit string, rated_mw double")] * (
        kind is UnitStatusStream
    )
    job = kind(spark, str(tmp_path), *extra_args)
    job.apply_batch(readings.filter("reading_id < 79"), 0)
    opened.clear()
    job.apply_batch(readings.filter("reading_id = 79"), 1)
    assert opened and all("=" in folder.name for folder in opened)
    assert set(Counter(folder.parent for folder in opened).values()) == {1}
    assert job.result().count() == 20


def test_finished_runs_are_read_only_for_late_data(spark, tmp_path, opened):
    # Five units each have one run per week for eight weeks. Every run contains one full cycle.
    week = F.expr("reading_id div 4 % 8")
    readings = make_readings(
        spark, {unit: [0, 100, 0, 100] * 8 for unit in "ABCDE"}
    ).withColumns(
        {
            "run_number": week,
            "local_time": F.col("local_time") + interval_literal(timedelta(7)) * week,
        }
    )
    is_late = F.col("reading_id") == 7
    is_recent = F.col("reading_id") % 32 >= 26
    job = CycleSummaryStream(spark, str(tmp_path))
    finished_run_reads = []
    for batch_id, predicate in enumerate([~is_late & ~is_recent, is_recent, is_late]):
        opened.clear()
        job.apply_batch(readings.filter(predicate), batch_id)
        finished_run_reads.append(
            sum("finished_runs" in folder.parts for folder in opened)
        )
    assert finished_run_reads == [0, 0, 1]
    assert_same_rows(job.result().select("qty_full_cycles", "readings"), [(2, 4)] * 40)


def test_csv_ingest_does_not_reread_lines_from_earlier_batches(spark, tmp_path, opened):
    # The last line is intentionally malformed so that it is rejected.
    csv_text = "Local_time,Unit,RunNumber,MWSEL\n2025-03-03 00:00:00,A,1,5\nbroken\n"
    schema = "file_id long, file_name string, csv_text string"
    job = CsvIngestStream(spark, str(tmp_path))
    for batch_id, name in enumerate("ab"):
        opened.clear()
        job.apply_batch(
            job.prepare(make_df(spark, [(batch_id, name, csv_text)], schema)), batch_id
        )
    assert [folder.name for folder in opened if "csv_lines" in folder.parts] == [
        "batch=1"
    ] * 2
    counts = job.result().select("file_name", "accepted_lines", "rejected_lines")
    assert_same_rows(counts, [("a", 1, 1), ("b", 1, 1)])


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    readings = make_readings(spark, {"A": [1.0] * 1500})
    job = OperatingSessionStream(spark, str(tmp_path))
    job.apply_batch(readings.filter("reading_id IN (1420, 1480)"), 0)
    assert job.result().count() == 2
    job.apply_batch(readings.filter("reading_id = 1450"), 1)
    assert_same_rows(job.result(), [("A", minute(1420), minute(1480), 3, 1.0)])


@pytest.mark.parametrize("whole_file_bytes", [1000, 10], ids=["whole", "in blocks"])
def test_landing_folder_files_are_ingested_exactly_once(
    spark, tmp_path, whole_file_bytes
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    # The last line is intentionally malformed so that it is rejected.
    base_csv = "Local_time,Unit,RunNumber,MWSEL\n2025-03-03 00:00:00,A,1,5\nbroken\n"
    landing_dir = tmp_path / "landing"
    job = LandingFolderStream(
        spark, str(tmp_path / "output"), str(landing_dir), whole_file_bytes
    )
    for day, csv_text in enumerate(
        [base_csv, base_csv, "", base_csv.replace("broken", ",A,1,6")]
    ):
        (landing_dir / f"[{day}] +5%").mkdir(parents=True)
        (landing_dir / f"[{day}] +5%" / "plant a.csv").write_text(csv_text)
        manifest = job.catch_up(job.feed())
        assert job.files_of(day).count() == 1
    counts = manifest.select(
        "file_name", "deliveries", "accepted_lines", "rejected_lines"
    )
    assert_same_rows(
        counts, [("plant a.csv", *row) for row in [(2, 1, 1), (1, 0, 0), (1, 2, 0)]]
    )
    assert job.loaded_lines().readings.count() == 3
