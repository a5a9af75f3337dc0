"""Apply Arrow kernels to chunks, for sequential logic that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.tasks import deal, needs_more_tasks

# A kernel receives several complete, sorted chunks. Chunk i is the slice bounds[i]:bounds[i + 1].
Kernel = Callable[[pa.Table, np.ndarray], pa.Table]

_BYTES_PER_CALL = 4 * 2**20


def map_chunks(
    df: DataFrame, partitioner: ChunkPartitioner, kernel: Kernel, added_schema: str = ""
) -> DataFrame:
    """Apply `kernel` to a DataFrame already chunked by `partitioner`.

    The kernel returns the input columns plus those declared in the DDL string `added_schema`. Unlike
    `applyInArrow`, this batches many short series per call, avoiding most of the per-series overhead.
    """
    added_fields = StructType.fromDDL(added_schema).fields if added_schema else []
    schema = StructType([*df.schema.fields, *added_fields]).toNullable()
    return map_groups(
        df,
        partitioner.partition,
        kernel,
        schema,
        partitioner.sort_order(),
        partitioner.total_rows,
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    kernel: Kernel,
    output_schema: StructType | str,
    order_by: Sequence[Column | str] = (),
    total_rows: float = 0,
) -> DataFrame:
    """Group by `group_keys` and apply `kernel` to several groups per call.

    The caller must bound the group size. Passing an estimate of `total_rows` also limits the number
    of rows each task sorts.
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in rebatch_by_group(batches, group_keys):
            yield from kernel(table, bounds).select(schema.names).cast(
                arrow_schema
            ).to_batches()

    is_large_input = needs_more_tasks(df.sparkSession, total_rows)
    partitioned_df = (
        deal(df, group_keys, total_rows)
        if is_large_input
        else df.repartition(*group_keys)
    )
    return partitioned_df.sortWithinPartitions(*group_keys, *order_by).mapInArrow(
        apply_kernel, schema
    )


def iter_chunk_bounds(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over each chunk's start (inclusive) and end (exclusive) row indices."""
    return zip(bounds[:-1].tolist(), bounds[1:].tolist())


def take_with_columns(
    table: pa.Table, row_indices: Sequence[int] | np.ndarray, **columns: Sequence
) -> pa.Table:
    """Return the rows of `table` at `row_indices`, with `columns` added or replaced."""
    selected = table.take(np.asarray(row_indices, dtype=np.int64))
    return pa.table({**dict(zip(selected.column_names, selected.columns)), **columns})


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Combine sorted batches into tables of complete groups, yielding each with its group boundaries."""
    buffer = []
    buffered_bytes = 0
    flush_threshold = _BYTES_PER_CALL
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_threshold:
            table = pa.Table.from_batches(buffer)
            complete_bounds = _find_group_bounds(table, group_keys)[:-1]
            if len(complete_bounds) > 1:
                yield table.slice(0, complete_bounds[-1]), complete_bounds
            remainder = table.slice(complete_bounds[-1])
            buffer = remainder.to_batches()
            buffered_bytes = remainder.nbytes
            flush_threshold = max(_BYTES_PER_CALL, 2 * buffered_bytes)
    if buffered_bytes:
        table = pa.Table.from_batches(buffer)
        yield table, _find_group_bounds(table, group_keys)


def _find_group_bounds(table: pa.Table, group_keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(table.num_rows - 1, dtype=bool)
    for column in table.select(list(group_keys)).columns:
        key_changed |= (
            pc.not_equal(column[1:], column[:-1])
            .fill_null(False)
            .to_numpy()
            .astype(bool)
        )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [table.num_rows]])
