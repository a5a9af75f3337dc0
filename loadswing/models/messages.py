"""Compute forward and backward messages over chains of transfer matrices, one per block of a run.

Chains too long for one task use a parallel prefix scan. Blocks are split into groups, messages are
computed recursively over the groups' matrix products, and then propagated within each group.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.kernels import iter_chunk_bounds, map_groups, take_with_columns
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

GROUP_BLOCKS = 4096

_BLOCK_KEY_SCHEMA = "unit string, run_number bigint, block bigint"
TRANSFERS_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, transfer array<double>"
_MESSAGES_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, entering array<double>, leaving array<double>"


def compute_block_messages(
    transfers: DataFrame, states: int, max_blocks: int
) -> DataFrame:
    """Compute each block's forward (`entering`) and backward (`leaving`) messages.

    Up to a scale factor, these are the column sums of the product of all preceding `transfer`
    matrices and the row sums of the product of all following ones. No run may exceed `max_blocks`.
    """
    keys = [*RUN_KEYS, "group"]
    grouped = transfers.withColumn("group", F.expr(f"block div {GROUP_BLOCKS}"))
    if max_blocks > GROUP_BLOCKS:
        grouped = materialize(grouped, "transfers")
        products = map_groups(
            grouped,
            keys,
            partial(_multiply_transfer_matrices, states),
            TRANSFERS_SCHEMA,
            ["block"],
        )
        group_messages = compute_block_messages(
            products, states, ceil(max_blocks / GROUP_BLOCKS)
        )
        grouped = grouped.join(group_messages.withColumnRenamed("block", "group"), keys)
    else:
        grouped = with_uniform_messages(grouped, states)
    return map_groups(
        grouped, keys, partial(_propagate_messages, states), _MESSAGES_SCHEMA, ["block"]
    )


def with_uniform_messages(blocks: DataFrame, states: int) -> DataFrame:
    """Add uniform (uninformative) forward and backward messages to each block."""
    return blocks.withColumns(
        dict.fromkeys(("entering", "leaving"), F.lit([1.0] * states))
    )


def to_ndarray(column: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, *shape)


def to_list_array(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors[0].size
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def _multiply_transfer_matrices(
    states: int, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    transfers = to_ndarray(table["transfer"], states, states)
    products = [
        reduce(lambda acc, matrix: _normalize(acc @ matrix), transfers[start:end])
        for start, end in iter_chunk_bounds(bounds)
    ]
    group_starts = bounds[:-1]
    groups = table["group"].take(group_starts)
    return take_with_columns(
        table, group_starts, block=groups, transfer=to_list_array(np.array(products))
    )


def _propagate_messages(states: int, table: pa.Table, bounds: np.ndarray) -> pa.Table:
    transfers = to_ndarray(table["transfer"], states, states)
    forward, backward = (
        to_ndarray(table[name], states).copy() for name in ("entering", "leaving")
    )
    for start, end in iter_chunk_bounds(bounds):
        for i in range(start + 1, end):
            forward[i] = _normalize(forward[i - 1] @ transfers[i - 1])
        for i in range(end - 1, start, -1):
            backward[i - 1] = _normalize(transfers[i] @ backward[i])
    indices = np.arange(table.num_rows)
    return take_with_columns(
        table, indices, entering=to_list_array(forward), leaving=to_list_array(backward)
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum()
