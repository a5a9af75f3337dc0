"""Run the load-cycle jobs from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadswing.jobs.backfill import backfill_days
from loadswing.jobs.curation import (
    CorrectedReadingsTable,
    write_archive,
    write_clean_readings,
    write_relabelled_readings,
)
from loadswing.jobs.cycle_analysis import (
    SUMMARY_TABLE,
    analyze_exports,
    analyze_readings,
    observe_exports,
    publish_results,
)
from loadswing.jobs.cycle_causes import write_cycle_causes
from loadswing.jobs.events_table import VERSIONS_TABLE, open_events_table
from loadswing.jobs.history import write_lifetime_history
from loadswing.jobs.refresh import WeeklyRefresh
from loadswing.jobs.retention import retire_events
from loadswing.plans import all_queries
from loadswing.session import build_session
from loadswing.settings import RUN_KEYS, STANDARD_RULES, CycleRules
from loadswing.sources.csv_writer import write_export
from loadswing.sources.files import exists
from loadswing.sources.stored import replace_table
from loadswing.sources.synthetic import generate_readings
from loadswing.sources.tables import SCHEMAS, read_readings, read_units, stream_table
from loadswing.streaming.activity import LoadWindowStream, OperatingSessionStream
from loadswing.streaming.cycles import CycleAlertStream, CycleSummaryStream
from loadswing.streaming.ingest import DistinctReadingStream, LandingFolderStream
from loadswing.streaming.status import UnitStatusStream
from loadswing.streaming.trips import TripContextStream, union_streams

_PATH_OPTION_HELP = {
    "exports": "a CSV export, or a folder of them",
    "tables": "the folder of input tables, such as load_readings.parquet",
    "fixes": "a Parquet table of corrections",
    "results": "the output folder of `analyze`, `annotate` or `refresh`",
    "output": "the folder under which the results are kept",
}
_STREAM_CLASSES = {
    "alerts": CycleAlertStream,
    "summary": CycleSummaryStream,
    "distinct": DistinctReadingStream,
    "windows": LoadWindowStream,
    "sessions": OperatingSessionStream,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments`, or else the process's own arguments, name."""
    options = _build_parser().parse_args(arguments)
    options.command(build_session(options.master), options)


def _analyze(spark: SparkSession, options: Namespace) -> None:
    """Annotate the readings of CSV exports, count their cycles, and store both tables."""
    analyze_exports(
        spark, options.exports, options.output, _build_cycle_rules(options)
    ).orderBy(*RUN_KEYS).show()


def _annotate(spark: SparkSession, options: Namespace) -> None:
    """Do what `analyze` does, from the readings table."""
    analyze_readings(
        read_readings(spark, options.tables),
        options.output,
        rules=_build_cycle_rules(options),
    )


def _observe(spark: SparkSession, options: Namespace) -> None:
    """Show the cycles observed in CSV exports, and store nothing."""
    observe_exports(spark, options.exports, _build_cycle_rules(options)).orderBy(
        *RUN_KEYS
    ).show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the events and summary tables into the catalog, or into a database."""
    if exists(spark, f"{options.results}/{VERSIONS_TABLE}"):
        kept = WeeklyRefresh(
            spark, options.results, StructType.fromDDL(SCHEMAS["load_readings"])
        )
        events = kept.current_events()
        summary = kept.current_summary()
    else:
        events = open_events_table(spark, options.results).read()
        summary = spark.read.parquet(f"{options.results}/{SUMMARY_TABLE}")
    publish_results(events, summary, options.jdbc_url)


def _generate(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic ramp readings as CSV exports."""
    units = spark.range(1, options.units + 1).select(
        F.concat(F.lit("U"), "id").alias("unit")
    )
    readings = generate_readings(units, options.runs, options.samples, options.seed)
    write_export(readings, options.output)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the readings table as CSV exports."""
    write_export(read_readings(spark, options.tables), options.output)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Store the clean readings and their quarantine, and rebuild the table that fixes go into."""
    kept = write_clean_readings(read_readings(spark, options.tables), options.output)
    CorrectedReadingsTable(spark, options.output).start_from(kept)


def _fix(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of corrections into the readings that `clean` stored."""
    CorrectedReadingsTable(spark, options.output).merge(
        spark.read.parquet(options.fixes), options.batch
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Store only the readings needed to redraw every run."""
    write_archive(
        read_readings(spark, options.tables), options.output, options.tolerance_mw
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Bring the stored events and summary up to date with the weeks received since last time."""
    readings = read_readings(spark, options.tables)
    refresh = WeeklyRefresh(spark, options.output, readings.schema)
    refresh.catch_up(readings)
    refresh.vacuum()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute a range of days of the events table that `annotate` keeps."""
    readings = read_readings(spark, options.tables)
    backfill_days(readings, options.output, options.first_day, options.last_day)


def _retire(spark: SparkSession, options: Namespace) -> None:
    """Thin the stored events of the runs that were wholly received before a cut-off."""
    retire_events(spark, options.output, options.cutoff)


def _explain(spark: SparkSession, options: Namespace) -> None:
    """Store the cause of every counted drop, and show how many each cause accounts for."""
    drops = write_cycle_causes(spark, options.tables, options.output)
    drops.groupBy("cause").count().orderBy(F.desc("count")).show()


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Store the readings under registered unit names, and show the names that did not match."""
    readings = read_readings(spark, options.tables)
    units = read_units(spark, options.tables)
    names = write_relabelled_readings(readings, units, options.output)
    names.filter(F.col("match_kind") != "exact").orderBy(F.desc("readings")).show()


def _history(spark: SparkSession, options: Namespace) -> None:
    """Merge CSV exports and the readings table into one history, and store lifetime counts."""
    readings = read_readings(spark, options.tables)
    units = read_units(spark, options.tables)
    write_lifetime_history(options.exports, readings, units, options.output)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports as they land in a folder, each file once."""
    job = LandingFolderStream(spark, options.output, options.exports)
    job.start(job.feed(), options.every).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current while files are added to the readings table."""
    feed = stream_table(spark, options.tables, "load_readings", options.files_per_batch)
    if options.job == "status":
        job = UnitStatusStream(spark, options.output, read_units(spark, options.tables))
    elif options.job == "trips":
        job = TripContextStream(spark, options.output)
        feed = union_streams(feed, stream_table(spark, options.tables, "unit_log"))
    else:
        job = _STREAM_CLASSES[options.job](spark, options.output)
    job.start(feed, options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries, and show its first rows or store all of them."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        replace_table(result, f"{options.output}/{options.name}")
    else:
        result.show()


def _build_cycle_rules(options: Namespace) -> CycleRules:
    return CycleRules(
        **{name: getattr(options, name) for name in asdict(STANDARD_RULES)}
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadswing", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        """A subcommand that takes its name and help from `command`, and `paths` as arguments."""
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path, help=_PATH_OPTION_HELP[path])
        return added

    storing = add(_analyze, "exports", "output"), add(_annotate, "tables", "output")
    for detecting in (*storing, add(_observe, "exports")):
        for name, default in asdict(STANDARD_RULES).items():
            flag = "--" + name.replace("_", "-")
            detecting.add_argument(flag, type=type(default), default=default)

    generate = add(_generate, "output")
    for name, default in {"units": 1, "runs": 2, "samples": 120, "seed": 42}.items():
        generate.add_argument(f"--{name}", type=int, default=default)

    for command in (_export, _clean, _explain, _reconcile, _refresh):
        add(command, "tables", "output")
    add(_history, "exports", "tables", "output")
    add(_retire, "output").add_argument(
        "cutoff", type=datetime.fromisoformat, help="as 2025-03-17"
    )
    add(_publish, "results").add_argument("--jdbc-url")
    add(_fix, "fixes", "output").add_argument(
        "batch", help="a name for the batch's quarantine"
    )
    add(_archive, "tables", "output").add_argument(
        "--tolerance-mw", type=float, default=2.0
    )

    backfill = add(_backfill, "tables", "output")
    for name in ("first_day", "last_day"):
        backfill.add_argument(
            name, type=date.fromisoformat, help="as 2025-03-17; included"
        )

    stream = add(_stream, "tables", "output")
    stream.add_argument("job", choices=[*_STREAM_CLASSES, "status", "trips"])
    stream.add_argument("--files-per-batch", type=int)
    for streaming in (stream, add(_watch, "exports", "output")):
        streaming.add_argument(
            "--every",
            type=_seconds,
            metavar="SECONDS",
            help="keep running, rather than catch up",
        )

    query = add(_query, "tables")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="a folder in which to store the result as the table NAME"
    )
    return parser
