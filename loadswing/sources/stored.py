"""Result tables stored as plain Parquet, written so that an interrupted job is safe to rerun.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from loadswing.functions.values import as_column, quoted
from loadswing.sources.files import exists, list_visible_names, read_json, write_json

# A log partition is compacted once it has more batch directories than this.
MAX_BATCH_FOLDERS = 16

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite and return a table in the session catalog, where SQL clients can query it."""
    df.write.saveAsTable(name, mode="overwrite")
    return df.sparkSession.table(name)


def replace_database_table(
    df: DataFrame, url: str, name: str, max_connections: int = 16
) -> None:
    """Overwrite a table over JDBC. Map columns are serialized to JSON, as SQL has no map type."""
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    serialized_df = df.withColumns(
        {column: F.to_json(quoted(column)) for column in map_cols}
    )
    serialized_df.write.jdbc(
        url, name, "overwrite", {"numPartitions": str(max_connections)}
    )


def partition_names(df: DataFrame, partition: Column | str) -> list[str]:
    """Return the distinct values of a partition column, formatted as in directory names."""
    distinct_df = df.select(as_column(partition).alias("value")).distinct()
    return sorted(row[0] for row in distinct_df.select(_folder_name("value")).collect())


def _folder_name(partition: str) -> Column:
    return F.coalesce(F.col(partition).cast("string"), F.lit(_NULL_PARTITION_NAME))


@dataclass(frozen=True)
class _PartitionedTable:
    """A Parquet table partitioned by the column `partition`.

    With `regroup`, rows are rebalanced by partition before a write. This spreads skewed partitions
    across tasks and stops each task from writing a small file to every partition. It is not worth
    the shuffle for writes to only a few partitions. Files are sorted by `order` for data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str
    regroup: bool = True
    order: tuple[str, ...] = ()

    def check_layout(self) -> None:
        """Raise `ValueError` if existing data is partitioned differently, as a write would hide it."""
        names = list_visible_names(self.spark, self.path)
        if not all(name.startswith(f"{self.partition}=") for name in names):
            raise ValueError(
                f"{self.path} holds a table that is not stored by {self.partition}"
            )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = schema.toNullable()
        requested_paths = (
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        existing_paths = [path for path in requested_paths if exists(self.spark, path)]
        if not existing_paths:
            return self.spark.range(1).filter(F.lit(False)).select().to(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).to(schema)

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.partition}={name}"

    def _overwrite(
        self, df: DataFrame, *subpartition_cols: str, mode: str = "dynamic"
    ) -> None:
        """Overwrite the partitions present in `df`, or all partitions in `static` mode."""
        if self.regroup:
            df = df.hint("rebalance", self.partition)
        if self.order:
            df = df.sortWithinPartitions(
                self.partition, *subpartition_cols, *self.order
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self.partition, *subpartition_cols).parquet(self.path)


class BatchLog(_PartitionedTable):
    """An append-only table of numbered batches. Its schema must end with `batch bigint`."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. A retry overwrites the output of the earlier attempt."""
        self._overwrite(df.withColumn("batch", F.lit(batch_id)), "batch")

    def read_batch(self, partitions: Sequence[str], batch_id: int) -> DataFrame:
        """Read one batch from the given partitions without listing other batches."""
        return self.read([f"{name}/batch={batch_id}" for name in partitions])

    def may_be_crowded(self, next_batch: int) -> bool:
        """Return whether enough batches have been written that compaction may be needed."""
        return next_batch >= MAX_BATCH_FOLDERS

    def compact(
        self,
        partitions: Sequence[str],
        next_batch: int,
        retention_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact each of `partitions` that has too many batches into batch `next_batch - 1`.

        Call this before `next_batch` reads the log. The compacted rows are staged first, so an
        interrupted compaction resumes from the staged data.
        """
        staging = replace(self, path=f"{self.path}/_staging/rows", regroup=True)
        self._finish_compaction(staging)
        batch_counts = {
            name: len(list_visible_names(self.spark, self._folder(name)))
            for name in partitions
        }
        if to_compact := [
            name for name in partitions if batch_counts[name] > MAX_BATCH_FOLDERS
        ]:
            compacted_df = retention_filter(
                self.read(to_compact).filter(F.col("batch") < next_batch)
            )
            last_batch = F.lit(next_batch - 1).cast("long")
            staging._overwrite(
                compacted_df.withColumn("batch", last_batch), mode="static"
            )
            write_json(self.spark, f"{self.path}/_compacting", to_compact)
            self._finish_compaction(staging)

    def _finish_compaction(self, staging: BatchLog) -> None:
        pending_partitions = read_json(self.spark, f"{self.path}/_compacting")
        if not pending_partitions:
            return
        for name in pending_partitions:
            partition_table = replace(
                self, path=self._folder(name), partition="batch", regroup=False
            )
            partition_table._overwrite(
                staging.read([name]).drop(self.partition), mode="static"
            )
        write_json(self.spark, f"{self.path}/_compacting", [])


class PartitionOverwriteTable(_PartitionedTable):
    """A table that is updated by overwriting individual partitions.

    New data is fully staged before any partition is overwritten. If the job is interrupted during
    the overwrite, `read` serves those partitions from the staged copy, and the next call to
    `revise` completes the overwrite first.
    """

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        existing_df = super().read(partitions)
        pending = self._pending_change()
        if pending is None:
            return existing_df
        partition_name = _folder_name(self.partition)
        df = existing_df.filter(
            ~partition_name.isin(pending["partitions"])
        ).unionByName(self._staged_rows())
        return df if partitions is None else df.filter(partition_name.isin(*partitions))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._overwrite(df, mode="static")

    def revise(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        change_id: int | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their current rows.

        Repeating the latest `change_id` is a no-op, so an additive update is applied exactly once
        even if its batch is replayed.
        """
        self.check_layout()
        self._publish_staged()
        commit_id = uuid.uuid4().hex if change_id is None else str(change_id)
        if not partitions or commit_id == read_json(
            self.spark, f"{self.path}/_published"
        ):
            return
        existing_df = self.read(partitions)
        updated_df = transform(existing_df).to(existing_df.schema)
        updated_df.write.parquet(f"{self.path}/_staging/rows", mode="overwrite")
        write_json(
            self.spark,
            f"{self.path}/_staged",
            {"change": commit_id, "partitions": partitions},
        )
        self._publish_staged()

    def _pending_change(self) -> dict | None:
        staged = read_json(self.spark, f"{self.path}/_staged")
        published_id = read_json(self.spark, f"{self.path}/_published")
        return staged if staged and staged["change"] != published_id else None

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/_staging/rows")

    def _publish_staged(self) -> None:
        """Overwrite the partitions of a staged but unpublished change, if there is one."""
        staged = self._pending_change()
        if staged is None:
            return
        staged_df = self._staged_rows()
        existing_partitions = {
            name
            for name in staged["partitions"]
            if exists(self.spark, self._folder(name))
        }
        self._overwrite(staged_df)
        if existing_partitions:
            # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
            empty_df = staged_df.drop(self.partition).filter(F.lit(False))
            for stale_partition in existing_partitions.difference(
                partition_names(staged_df, self.partition)
            ):
                empty_df.write.parquet(self._folder(stale_partition), mode="overwrite")
        write_json(self.spark, f"{self.path}/_published", staged["change"])
