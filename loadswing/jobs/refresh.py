"""Incrementally update the events and summary tables from weekly batches of readings.

Each run affected by a batch is resumed just before its earliest new row, and the events from that
point on are written as a new version. The state store holds each run's counts and last few events,
so appending to a run reads no stored events. Only late-arriving rows require rereading the stored
versions, from their position onward.

The summary records the range of a run's events that each version holds, so updating it publishes
both tables at once. It is partitioned by the week a run first arrived, which never changes.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loadswing.functions.grading import COUNT_COLUMNS, COUNT_SCHEMA, GRADES
from loadswing.functions.times import to_week_start, timestamp_literal
from loadswing.functions.values import all_not_null, quoted
from loadswing.jobs.cycle_analysis import SUMMARY_TABLE
from loadswing.jobs.events_table import VERSIONS_TABLE
from loadswing.operators.chunks import position
from loadswing.operators.detector import (
    DERIVED_COLUMNS,
    DERIVED_SCHEMA,
    LOOK_AHEAD,
    MOMENTS_COLUMN,
    MOMENTS_SCHEMA,
    detect_cycles,
    detector_state,
)
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.summaries import with_start_stop_cycle
from loadswing.session import setting
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES
from loadswing.sources.files import (
    checkpoint,
    materialize,
    list_visible_names,
    read_json,
    short_lived_scratch,
    write_json,
)
from loadswing.sources.run_states import RunStateStore
from loadswing.sources.stored import (
    PartitionOverwriteTable,
    partition_names,
    replace_table,
)

# Resuming needs the rows that a new row can change, plus the window frame of the first of them.
_TAIL_ROWS = LOOK_AHEAD + STANDARD_RULES.frame_rows - 1

# The JVM does not JIT-compile longer methods, and whole-stage codegen of a resumed detector
# exceeds this limit.
_COMPILED_METHOD_BYTES = "8000"

_FIRST_BATCH_COLUMN = "first_batch"
_VERSION_COLUMN = "event_version"
_PARTS_COLUMN = "event_parts"
_POSITION_TYPE = "struct<missing_0 boolean, value_0 timestamp_ntz, missing_1 boolean, value_1 bigint>"
# `until` is a part's exclusive end. After position `warm`, that part alone can resume the run.
_PARTS_SCHEMA = f"{_PARTS_COLUMN} array<struct<{_VERSION_COLUMN} string, until {_POSITION_TYPE}, warm {_POSITION_TYPE}>>"
_COUNTER_COLUMNS = (*COUNT_COLUMNS, "readings")
_SUMMARY_SCHEMA = (
    f"unit string, run_number bigint, {COUNT_SCHEMA}, readings bigint, batches bigint, "
    f"last_batch date, {_PARTS_SCHEMA}, {_FIRST_BATCH_COLUMN} date"
)
_STATE_SCHEMA = (
    f"{COUNT_SCHEMA}, readings bigint, weeks array<date>, {_PARTS_SCHEMA}, {_FIRST_BATCH_COLUMN} date, "
    f"last_place {_POSITION_TYPE}"
)
_CARRYOVER_SCHEMA = (
    f"cycle_type double, cycle_group bigint, max_group double, {MOMENTS_SCHEMA}"
)


class WeeklyRefresh:
    """Maintain the result tables and completed-batch log under `output` for readings of `schema`."""

    def __init__(self, spark: SparkSession, output: str, schema: StructType) -> None:
        self.spark, self.output = spark, output
        added_fields = StructType.fromDDL(
            f"{DERIVED_SCHEMA}, {MOMENTS_SCHEMA}, {_VERSION_COLUMN} string"
        )
        self.versions = PartitionOverwriteTable(
            spark,
            f"{output}/{VERSIONS_TABLE}",
            StructType([*schema, *added_fields]),
            _VERSION_COLUMN,
        )
        self.summary = PartitionOverwriteTable(
            spark, f"{output}/{SUMMARY_TABLE}", _SUMMARY_SCHEMA, _FIRST_BATCH_COLUMN
        )
        self.summary.check_layout()
        tail_schema = StructType(
            [*schema, *StructType.fromDDL(_CARRYOVER_SCHEMA)]
        ).toNullable()
        state_schema = StructType.fromDDL(_STATE_SCHEMA).add(
            "tail", ArrayType(tail_schema)
        )
        self.runs = RunStateStore(spark, output, state_schema)
        self._tail_columns = [*map(quoted, tail_schema.names)]
        # Rows with a null run key never change. These files record the version holding them per week.
        self._stray_notes = f"{self.versions.path}/_strays"
        self._published_note = f"{self.versions.path}/_batches_published"

    def catch_up(self, readings: DataFrame) -> DataFrame:
        """Process the pending calendar weeks of `received_at` and return the summary.

        Each week's row count is recorded, so a week that has since gained rows is reprocessed.
        """
        weekly_counts = readings.groupBy(to_week_start("received_at")).count()
        for week, row_count in sorted(weekly_counts.collect()):
            marker_path = f"{self.output}/done_batches/{week}"
            if read_json(self.spark, marker_path) != row_count:
                with short_lived_scratch(self.spark):
                    self.apply_batch(readings.filter(_is_received_in_week(week)), week)
                write_json(self.spark, marker_path, row_count)
        return self.current_summary()

    def apply_batch(self, batch: DataFrame, week: date) -> None:
        """Recompute the runs that have rows in `batch`, which must hold all rows received in `week`."""
        version = f"{week}_{uuid.uuid4().hex}"
        batch_id = self.runs.next_batch()
        if batch_id == 0 and list_visible_names(self.spark, self.summary.path):
            raise ValueError(
                f"{self.output} holds a summary, but not the state of its runs"
            )
        affected_runs = checkpoint(
            self.runs.recall(checkpoint(_get_min_positions(batch)), batch_id)
        )
        resumed_rows = materialize(
            union_all([batch, self._events_in_reach(affected_runs)]), "resumed"
        )

        lookback = F.col("_back")
        # An earlier attempt may already have stored rows for this week.
        input_rows = resumed_rows.filter(
            lookback.isNull() | ~_is_received_in_week(week)
        ).select(batch.columns)
        prior_state = (
            resumed_rows.filter(lookback == LOOK_AHEAD + 1).select(
                *RUN_KEYS, detector_state()
            )
            if batch_id
            else None
        )
        annotated = detect_cycles(
            input_rows, derived=(*DERIVED_COLUMNS, MOMENTS_COLUMN), past=prior_state
        )
        with setting(
            self.spark, "spark.sql.codegen.hugeMethodLimit", _COMPILED_METHOD_BYTES
        ):
            events = replace_table(
                annotated, f"{self.versions.path}/{_VERSION_COLUMN}={version}"
            )

        superseded = resumed_rows.filter(lookback <= LOOK_AHEAD)
        deltas = checkpoint(_compute_count_deltas(events, superseded))
        boundaries = self._ends(
            events,
            deltas,
            superseded,
            settled=resumed_rows.filter(lookback > LOOK_AHEAD),
        )
        runs = affected_runs.join(deltas, list(RUN_KEYS)).join(
            boundaries, list(RUN_KEYS)
        )
        states = runs.withColumn("state", _build_next_state(week, version))
        states = self.runs.save(states, F.col("state")[_FIRST_BATCH_COLUMN], batch_id)

        self.summary.revise(
            partition_names(states, f"state.{_FIRST_BATCH_COLUMN}"),
            lambda existing: union_all(
                [
                    existing.join(states, list(RUN_KEYS), "anti"),
                    _summarize_states(states),
                ]
            ),
        )
        write_json(self.spark, f"{self._stray_notes}/{week}", version)
        write_json(self.spark, self._published_note, batch_id + 1)

    def current_summary(self) -> DataFrame:
        return self.summary.read().drop(_PARTS_COLUMN, _FIRST_BATCH_COLUMN)

    def current_events(self) -> DataFrame:
        """Return every reading received so far, annotated as of the latest batch."""
        return self._current(self.versions.read()).drop(MOMENTS_COLUMN, _VERSION_COLUMN)

    def vacuum(self) -> None:
        """Delete superseded rows from the versions where they are the majority."""
        if (read_json(self.spark, self._published_note) or 0) != self.runs.next_batch():
            raise ValueError("a batch was stopped half way; catch up before vacuuming")
        stored_events = self.versions.read()
        current_counts = (
            self._current(stored_events)
            .groupBy(_VERSION_COLUMN)
            .agg(F.count("*").alias("current"))
        )
        version_counts = (
            stored_events.groupBy(_VERSION_COLUMN)
            .count()
            .join(current_counts, _VERSION_COLUMN, "left")
        )
        stale_versions = version_counts.filter(
            2 * F.zeroifnull("current") < F.col("count")
        )
        self.versions.revise(
            partition_names(stale_versions, _VERSION_COLUMN), self._current
        )

    def _current(self, stored_events: DataFrame) -> DataFrame:
        weeks = list_visible_names(self.spark, self._stray_notes)
        null_key_versions = [
            read_json(self.spark, f"{self._stray_notes}/{week}") for week in weeks
        ]
        null_key_events = stored_events.filter(
            ~all_not_null(*RUN_KEYS) & F.col(_VERSION_COLUMN).isin(null_key_versions)
        )
        return null_key_events.unionByName(
            _select_events_in_parts(
                stored_events, self.summary.read().select(*RUN_KEYS, _PARTS_COLUMN)
            )
        )

    def _events_in_reach(self, affected_runs: DataFrame) -> DataFrame:
        """Return each run's existing events, starting a few rows before its first new row.

        `_back` is the number of rows by which an event precedes that row, or 0 for later events.
        """
        is_late = F.col("_first_new") <= F.col("state.last_place")
        tails = affected_runs.filter(~is_late).select(F.posexplode("state.tail"))
        tail_events = tails.select("col.*", (F.col("pos") + 1).alias("_back"))

        late_runs = affected_runs.filter(is_late).select(
            *RUN_KEYS, "_first_new", _parts_to_reread().alias(_PARTS_COLUMN)
        )
        versions_to_read = partition_names(
            late_runs, F.explode(f"{_PARTS_COLUMN}.{_VERSION_COLUMN}")
        )
        if not versions_to_read:
            return tail_events
        stored_events = _select_events_in_parts(
            self.versions.read(versions_to_read), late_runs
        )
        is_before = _place() < F.col("_first_new")
        preceding_events = _leading(
            stored_events.filter(is_before), _place().desc(), "_back"
        )
        reread_events = preceding_events.union(
            stored_events.filter(~is_before).withColumn("_back", F.lit(0))
        )
        return tail_events.union(reread_events.select(*self._tail_columns, "_back"))

    def _ends(
        self,
        events: DataFrame,
        deltas: DataFrame,
        superseded: DataFrame,
        settled: DataFrame,
    ) -> DataFrame:
        """Return each run's new `tail` (latest first) and its new part's start, `warm` and end positions.

        The running value count increases by at most one per row, so only events whose count is
        near the run's minimum or maximum need sorting.
        """
        events_with_range = lookup(
            events, deltas.select(*RUN_KEYS, "_least", "_greatest"), RUN_KEYS, "inner"
        )
        earliest_events = events_with_range.filter(
            _running_value_count() < F.col("_least") + _TAIL_ROWS
        )
        latest_events = events_with_range.filter(
            _running_value_count() > F.col("_greatest") - _TAIL_ROWS
        )
        position_col = _place().alias("_place")

        tail_candidates = latest_events.select(self._tail_columns).union(
            settled.select(self._tail_columns)
        )
        ranked_event = F.struct("_back", F.struct(self._tail_columns).alias("event"))
        tail = F.array_sort(
            F.collect_list(ranked_event),
            lambda left, right: left["_back"] - right["_back"],
        )
        tail_by_run = _leading(tail_candidates, _place().desc(), "_back").groupBy(
            *RUN_KEYS
        )
        tails = tail_by_run.agg(
            tail["event"].alias("tail"), F.max(_place()).alias("last_place")
        )

        head_rows = _leading(
            earliest_events.select(*RUN_KEYS, position_col), F.col("_place"), "_number"
        )
        head_rows = head_rows.filter(F.col("_number").isin(1, _TAIL_ROWS))
        warmup_end = F.max(
            F.when(F.col("_number") == _TAIL_ROWS, F.col("_place"))
        ).alias("warm")
        recomputed_by_run = union_all(
            [head_rows, superseded.select(*RUN_KEYS, position_col)]
        ).groupBy(*RUN_KEYS)
        return tails.join(
            recomputed_by_run.agg(warmup_end, F.min("_place").alias("_redone")),
            list(RUN_KEYS),
        )


def _place() -> Column:
    return position(RAW_READINGS.order)


def _running_value_count() -> Column:
    return F.col(MOMENTS_COLUMN)["n"]


def _get_min_positions(batch: DataFrame) -> DataFrame:
    """Return a lower bound on each run's new positions, using min time and min id to avoid a sort."""
    min_exprs = (F.min(name).alias(name) for name in RAW_READINGS.order)
    runs = batch.filter(all_not_null(*RUN_KEYS)).groupBy(*RUN_KEYS).agg(*min_exprs)
    return runs.select(*RUN_KEYS, _place().alias("_first_new"))


def _leading(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """Return each run's first `_TAIL_ROWS` rows by `order`. Spark also limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*RUN_KEYS).orderBy(order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= _TAIL_ROWS)


def _parts_to_reread() -> Column:
    """A run's parts from the last one that has enough rows before the first new row."""
    parts = F.col("state")[_PARTS_COLUMN]
    resumable_indices = F.transform(
        parts,
        lambda part, index: F.when(
            part["warm"] < F.least("_first_new", part["until"]), index
        ),
    )
    return F.slice(
        parts, F.zeroifnull(F.array_max(resumable_indices)) + 1, F.size(parts)
    )


def _select_events_in_parts(stored_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the stored events covered by the parts in `runs`, joined to its other columns."""
    parts = runs.select("*", F.inline(_PARTS_COLUMN)).drop(_PARTS_COLUMN, "warm")
    is_current = F.isnull("until") | (_place() < F.col("until"))
    return (
        lookup(stored_events, parts, [*RUN_KEYS, _VERSION_COLUMN], "inner")
        .filter(is_current)
        .drop("until")
    )


def _compute_count_deltas(events: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return each run's counter deltas and the min and max running value count of its new events."""
    signed_dfs = [
        events.select(
            *RUN_KEYS,
            "cycle_type",
            F.lit(1).alias("_sign"),
            _running_value_count().alias("_n"),
        ),
        superseded.select(*RUN_KEYS, "cycle_type", F.lit(-1).alias("_sign")),
    ]
    grade_deltas = [
        F.sum(F.when(F.col("cycle_type") == grade, F.col("_sign")).otherwise(0)).alias(
            name
        )
        for grade, name in zip(GRADES, COUNT_COLUMNS)
    ]
    count_range = F.min("_n").alias("_least"), F.max("_n").alias("_greatest")
    return (
        union_all(signed_dfs)
        .groupBy(*RUN_KEYS)
        .agg(*grade_deltas, F.sum("_sign").alias("readings"), *count_range)
    )


def _build_next_state(week: date, version: str) -> Column:
    """Build a run's next state, closing earlier parts at the resume point and adding an open one."""
    state = F.col("state")
    parts = F.col("state")[_PARTS_COLUMN]

    def starts_before_resume(_: Column, index: Column) -> Column:
        return (index == 0) | (F.get(parts, index - 1)["until"] < F.col("_redone"))

    def close_part(part: Column) -> Column:
        return part.withField("until", F.least(part["until"], "_redone"))

    def append_distinct(items: Column, item: Column) -> Column:
        return F.coalesce(F.array_union(items, F.array(item)), F.array(item))

    open_end = F.lit(None).cast(_POSITION_TYPE).alias("until")
    new_part = F.struct(F.lit(version).alias(_VERSION_COLUMN), open_end, "warm")
    return F.struct(
        *(
            (F.zeroifnull(state[name]) + F.col(name)).alias(name)
            for name in _COUNTER_COLUMNS
        ),
        append_distinct(state["weeks"], F.lit(week)).alias("weeks"),
        append_distinct(
            F.transform(F.filter(parts, starts_before_resume), close_part), new_part
        ).alias(_PARTS_COLUMN),
        F.coalesce(state[_FIRST_BATCH_COLUMN], F.lit(week)).alias(_FIRST_BATCH_COLUMN),
        "last_place",
        "tail",
    )


def _summarize_states(states: DataFrame) -> DataFrame:
    batch_columns = {"batches": F.size("weeks"), "last_batch": F.array_max("weeks")}
    return with_start_stop_cycle(
        states.select(*RUN_KEYS, "state.*")
        .withColumns(batch_columns)
        .drop("weeks", "tail")
    )


def _is_received_in_week(week: date) -> Column:
    start = timestamp_literal(str(week))
    end = timestamp_literal(str(week + timedelta(weeks=1)))
    return (F.col("received_at") >= start) & (F.col("received_at") < end)
