"""Encode integer columns as binary blocks that compress well with Spark's codecs.

A block is laid out in byte planes: the least significant byte of every value, then the next byte,
and so on. Packing and unpacking are vectorized across blocks, so small blocks incur no more Python
overhead than large ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadswing.llm.text import sizes_to_offsets


def pack_blocks(columns: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the unsigned `columns` into one block per group in `offsets`. Groups must be non-empty."""
    num_planes = columns.itemsize * len(columns)
    num_blocks = len(offsets) - 1
    data = columns.reshape(-1, 1).view(np.uint8).T.ravel()
    planes = _to_binary_array(data, np.tile(np.diff(offsets), num_planes))
    planes_by_block = planes.take(
        np.arange(num_planes * num_blocks).reshape(num_planes, num_blocks).T.ravel()
    )
    return _to_binary_array(
        _get_data_buffer(planes_by_block), np.diff(offsets) * num_planes
    ).cast(pa.binary())


def unpack_blocks(
    blocks: pa.ChunkedArray, row_counts: np.ndarray, num_columns: int
) -> np.ndarray:
    """Unpack blocks with the given `row_counts` into concatenated columns of the widest dtype present."""
    blocks = blocks.cast(pa.large_binary()).combine_chunks()
    plane_counts = pc.binary_length(blocks).to_numpy() // row_counts
    planes = _to_binary_array(
        _get_data_buffer(blocks), np.repeat(row_counts, plane_counts)
    )
    plane_offsets = sizes_to_offsets(plane_counts)[:-1]
    byte_width = plane_counts.max(initial=num_columns) // num_columns
    values = np.zeros((num_columns, row_counts.sum(), byte_width), np.uint8)
    for plane_index in range(byte_width * num_columns):
        (byte_index, column_index), has_plane = (
            divmod(plane_index, num_columns),
            plane_counts > plane_index,
        )
        plane_bytes = _get_data_buffer(
            planes.take(plane_offsets[has_plane] + plane_index)
        )
        values[column_index, :, byte_index][
            np.repeat(has_plane, row_counts)
        ] = plane_bytes
    return values.view(f"<u{byte_width}")[:, :, 0]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _get_data_buffer(binary_array: pa.Array) -> np.ndarray:
    _, offsets, data = binary_array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[binary_array.offset :][
        [0, len(binary_array)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]
