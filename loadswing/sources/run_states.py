"""Per-run state store for incremental jobs, with finished runs archived separately.

Runs have no end marker, and late data can arrive for any of them. However, nearly every row belongs
to one of its unit's latest runs. These are stored in `open_runs`, which scales with fleet size
rather than history. All others are archived in `finished_runs`, partitioned by week (`shelf`). Each
unit's range of run numbers is tracked per partition, so lookups can prune partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from loadswing.operators.joins import lookup, union_all
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import checkpoint, read_json, write_json
from loadswing.sources.stored import BatchLog, partition_names

OPEN_RUNS_PER_UNIT = 2

_ARCHIVED_RUN_SCHEMA = "unit string, run_number bigint, saved bigint, shelf bigint"
_PARTITION_RANGES_SCHEMA = (
    "shelves array<struct<shelf bigint, low bigint, high bigint>>"
)
_DAYS_PER_PARTITION = 7


class RunStateStore:
    """Stores one `state` of data type `kind` per run, in two tables under `output`.

    Batch IDs start at 0. Writes of the open runs alternate between two slots, so a batch replayed
    after a restart sees the same state as on its first attempt.
    """

    def __init__(self, spark: SparkSession, output: str, kind: DataType | str) -> None:
        self.spark = spark
        self._open = f"{output}/open_runs"
        kind = DataType.fromDDL(kind) if isinstance(kind, str) else kind
        self._state = StructField("state", kind)
        self._finished = BatchLog(
            spark, f"{output}/finished_runs", self._schema("batch bigint"), "shelf"
        )

    def next_batch(self) -> int:
        return max(self._slots(), default=-1) + 1

    def recall(self, runs: DataFrame, batch_id: int) -> DataFrame:
        """Join a small table of distinct runs to their `state` before this batch (null if new)."""
        if batch_id == 0:
            return runs.withColumn("state", F.lit(None).cast(self._state.dataType))
        prior_states, ranges = self._before(batch_id)
        missing_runs = runs.select(*RUN_KEYS).join(prior_states, list(RUN_KEYS), "anti")
        candidates = lookup(missing_runs, ranges, ["unit"], "inner").filter(
            "run_number BETWEEN low AND high"
        )
        if partitions := partition_names(candidates, "shelf"):
            archived = self._finished.read(partitions).filter(F.col("batch") < batch_id)
            prior_states = union_all(
                [
                    prior_states,
                    _latest(archived.join(missing_runs, list(RUN_KEYS), "semi")),
                ]
            )
        return runs.join(
            prior_states.select(*RUN_KEYS, "state"), list(RUN_KEYS), "left"
        )

    def save(self, states: DataFrame, day: Column, batch_id: int) -> DataFrame:
        """Upsert and return the given run states. `day` determines each run's archive partition."""
        week = F.floor(F.unix_date(day) / _DAYS_PER_PARTITION)
        metadata_cols = {"saved": F.lit(batch_id).cast("long"), "shelf": week}
        runs = states = checkpoint(
            states.withColumns(metadata_cols).select(*RUN_KEYS, *metadata_cols, "state")
        )
        prior_ranges = []
        if batch_id:
            prior_states, ranges = self._before(batch_id)
            runs = union_all(
                [states, prior_states.join(states, list(RUN_KEYS), "anti")]
            )
            prior_ranges = [ranges]

        newest_first = Window.partitionBy("unit").orderBy(
            F.desc("saved"), F.desc("run_number")
        )
        ranked_runs = runs.withColumn("_age", F.row_number().over(newest_first))
        open_runs = ranked_runs.filter(F.col("_age") <= OPEN_RUNS_PER_UNIT).drop("_age")
        runs_to_archive = runs.join(open_runs, list(RUN_KEYS), "anti")
        if self._finished.may_be_crowded(batch_id):
            self._finished.compact(
                partition_names(runs_to_archive, "shelf"), batch_id, _latest
            )
        self._finished.append(runs_to_archive, batch_id)

        new_ranges = runs_to_archive.selectExpr(
            "unit", "shelf", "run_number AS low", "run_number AS high"
        )
        slot_path = f"{self._open}/slot={batch_id % 2}"
        union_all(
            [open_runs, _collect_partition_ranges([new_ranges, *prior_ranges])]
        ).write.parquet(slot_path, mode="overwrite")
        write_json(self.spark, f"{slot_path}/_batch", batch_id)
        return states

    def _before(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the previous batch's open runs and run number ranges per unit and partition."""
        slot_path = self._slots().get(batch_id - 1)
        if slot_path is None:
            raise ValueError(
                f"{self._open} does not hold the runs before batch {batch_id}"
            )
        snapshot = self.spark.read.schema(
            self._schema(_PARTITION_RANGES_SCHEMA)
        ).parquet(slot_path)
        open_runs = snapshot.filter(F.isnotnull("run_number")).drop("shelves")
        return open_runs, snapshot.select("unit", F.inline("shelves"))

    def _slots(self) -> dict[int, str]:
        slot_paths = (f"{self._open}/slot={slot}" for slot in (0, 1))
        paths_by_batch = {
            read_json(self.spark, f"{path}/_batch"): path for path in slot_paths
        }
        return {
            batch_id: path
            for batch_id, path in paths_by_batch.items()
            if batch_id is not None
        }

    def _schema(self, last_column_ddl: str) -> StructType:
        return StructType(
            [
                self._state,
                *StructType.fromDDL(f"{_ARCHIVED_RUN_SCHEMA}, {last_column_ddl}"),
            ]
        )


def _latest(shelved: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*RUN_KEYS).orderBy(F.desc("saved"), F.desc("batch"))
    )
    return shelved.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _collect_partition_ranges(ranges: list[DataFrame]) -> DataFrame:
    by_partition = union_all(ranges).groupBy("unit", "shelf")
    merged_ranges = by_partition.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    range_list = F.collect_list(F.struct("shelf", "low", "high"))
    return merged_ranges.groupBy("unit").agg(range_list.alias("shelves"))
