"""Hash-keyed counts stored as sorted arrays in files that workers memory-map.

A key's prefix selects its shard and the following bits select a small bucket within that shard,
so only the key's tail has to be stored. Count rows are highly repetitive and dictionary-encoded.
With 32-bit tails, an entry takes about six bytes and the false positive rate is about one in a
billion. With 64-bit tails, key comparison is exact.

A shard is sized so that one task can aggregate it in memory. A file holds several adjacent shards
and is searched as a unit, so a worker needs few memory maps and keeps none of the data on its heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from loadswing.llm.text import sizes_to_offsets, factorize_keys, hash_columns

COUNTS_PER_KEY = 5

_KEYS_PER_BUCKET = 8
# Each file is written by a single task, so cap its shard count at 2 ** this value.
_MAX_SHARD_BITS_PER_FILE = 4
# Arrays are aligned to this size, so one view of the file serves all arrays of the same dtype.
_ROW_BYTES = 8 * COUNTS_PER_KEY
# Footer fields per shard: bucket bits, code width in bytes, and the offsets of its four arrays.
_DIRECTORY_FIELDS = 6


@dataclass(frozen=True)
class ShardLayout:
    """The number of key prefix bits that identify a shard and a file."""

    shard_bits: int
    file_bits: int

    @classmethod
    def of(cls, shard_bits: int) -> ShardLayout:
        """Build a layout whose file size grows with the square root of the corpus, up to a cap."""
        shard_bits_per_file = min(
            max(0, (shard_bits + 1) // 2 - 3), _MAX_SHARD_BITS_PER_FILE
        )
        return cls(shard_bits, shard_bits - shard_bits_per_file)

    @property
    def shards_per_file(self) -> int:
        return 2 ** (self.shard_bits - self.file_bits)


class HashArrayWriter:
    """Writes a hash array file one shard at a time.

    Each task attempt gets a unique `name`, so partially written files are never used.
    """

    def __init__(self, folder: str, layout: ShardLayout, tail_dtype: type) -> None:
        self.name = f"{uuid.uuid4().hex}.counts"
        self._layout = layout
        self._tail = tail_dtype
        filesystem, path = FileSystem.from_uri(f"{folder}/{self.name}")
        self._stream = filesystem.open_output_stream(path)
        self._directory = np.zeros(
            (_DIRECTORY_FIELDS, layout.shards_per_file), np.int64
        )
        # Shards that are never added point to these zero offsets, so their buckets read as empty.
        self._append(np.zeros(2, np.uint32))

    def add(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Write a shard's sorted `keys` and `counts` (one column per key), and return the key IDs."""
        bucket_bits = max(1, (len(keys) // _KEYS_PER_BUCKET).bit_length())
        buckets, suffixes = _split_keys(
            keys, self._layout.shard_bits, np.uint64(bucket_bits)
        )
        codes, unique_indices = factorize_keys(hash_columns(counts))
        codes = codes.astype(np.min_scalar_type(len(unique_indices)))
        arrays = (
            sizes_to_offsets(np.bincount(buckets, minlength=2**bucket_bits)).astype(
                np.uint32
            ),
            _extract_tails(suffixes, self._tail),
            codes,
            counts[:, unique_indices].T.astype(np.int64),
        )
        slot = shard % self._layout.shards_per_file
        self._directory[:, slot] = (
            bucket_bits,
            codes.itemsize,
            *map(self._append, arrays),
        )
        return _compute_key_ids(np.arange(len(keys)), shard, self._layout)

    def close(self) -> None:
        with self._stream:
            self._stream.write(self._directory.tobytes())

    def _append(self, array: np.ndarray) -> int:
        offset = self._stream.tell()
        self._stream.write(array.tobytes() + bytes(-array.nbytes % _ROW_BYTES))
        return offset


class HashArray:
    """A memory-mapped file from a folder previously passed to `distribute_to_executors`."""

    def __init__(
        self, folder: str, name: str, layout: ShardLayout, tail_dtype: type
    ) -> None:
        with pa.memory_map(f"{_resolve_local_path(folder)}/{name}") as file:
            mapped = np.frombuffer(file.read_buffer(), np.int64)
        arrays, directory = np.split(
            mapped, [-_DIRECTORY_FIELDS * layout.shards_per_file]
        )
        self.layout = layout
        self.directory = directory.reshape(_DIRECTORY_FIELDS, -1)
        self.starts = arrays.view(np.uint32)
        self.tails = arrays.view(tail_dtype)
        self.four_bytes_at = np.ndarray(arrays.nbytes - 3, np.uint32, arrays, strides=1)
        self.rows = arrays.reshape(-1, COUNTS_PER_KEY)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up `keys` and return the input indices, IDs and count rows of those found."""
        shards = key_prefix(keys, self.layout.shard_bits)
        slots = shards & (self.layout.shards_per_file - 1)
        (
            bucket_bits,
            code_bytes,
            bucket_offsets,
            tail_offsets,
            code_offsets,
            row_offsets,
        ) = self.directory
        buckets, suffixes = _split_keys(
            keys, self.layout.shard_bits, bucket_bits[slots].view(np.uint64)
        )
        buckets += (bucket_offsets // self.starts.itemsize)[slots]
        base = (tail_offsets // self.tails.itemsize)[slots]
        indices = self._search(
            suffixes, base + self.starts[buckets], base + self.starts[buckets + 1]
        )

        found = np.flatnonzero(indices >= 0)
        positions = (indices - base)[found]
        slots = slots[found]
        codes = self.four_bytes_at[code_offsets[slots] + positions * code_bytes[slots]]
        rows = (row_offsets // _ROW_BYTES)[slots] + (
            codes & (256**code_bytes - 1)[slots]
        )
        return (
            found,
            _compute_key_ids(positions, shards[found], self.layout),
            self.rows.take(rows, axis=0),
        )

    def _search(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the index of each key's tail within `[low, high)`, or -1 if it is absent.

        Hashes are uniformly distributed, so the linear scan starts at an interpolated position.
        """
        result = np.full(len(suffixes), -1)
        pending = np.flatnonzero(low < high)
        suffixes = suffixes[pending]
        low = low[pending]
        high = high[pending]
        tails = _extract_tails(suffixes, self.tails.dtype)
        pos = low + (key_prefix(suffixes, 16) * (high - low) >> 16)
        stored = self.tails[pos]
        last = np.where(stored < tails, high - 1, low)
        while pending.size:
            is_match = stored == tails
            matches = np.flatnonzero(is_match)
            active = np.flatnonzero(~is_match & (pos != last))
            result[pending[matches]] = pos[matches]
            pending = pending[active]
            tails = tails[active]
            pos = pos[active]
            last = last[active]
            pos += np.sign(last - pos)
            stored = self.tails[pos]
        return result


def key_prefix(keys: np.ndarray, bits: int) -> np.ndarray:
    """Return the `bits` most significant bits of each key as an integer."""
    return (keys >> np.uint64(64 - bits)).view(np.int64)


def group_by_prefix(
    keys: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group keys by `key_prefix` and return the sort order, distinct prefixes and group offsets."""
    prefixes = key_prefix(keys, bits).astype(np.min_scalar_type(2**bits - 1))
    order = np.argsort(prefixes, kind="stable")
    prefixes = prefixes[order]
    starts = np.flatnonzero(np.diff(prefixes, prepend=~prefixes[:1]))
    return order, prefixes[starts].astype(np.int32), np.append(starts, len(keys))


def group_by_file(
    keys: np.ndarray, layout: ShardLayout
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (file number, key indices) pair for each file that the keys map to."""
    order, files, offsets = group_by_prefix(keys, layout.file_bits)
    return zip(files.tolist(), np.split(order, offsets[1:-1]))


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Have Spark copy a remote folder to each executor once. Mounted folders are mapped in place."""
    if urlparse(folder).scheme != "file":
        spark.sparkContext.addFile(folder, recursive=True)


def _resolve_local_path(folder: str) -> str:
    uri = urlparse(folder)
    path = unquote(uri.path)
    return path if uri.scheme == "file" else SparkFiles.get(path.rpartition("/")[2])


def _split_keys(
    keys: np.ndarray, shard_bits: int, bucket_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the shard prefix and split each key into a bucket index and a left-aligned suffix."""
    shifted = keys << np.uint64(shard_bits)
    return (shifted >> (np.uint64(64) - bucket_bits)).view(
        np.int64
    ), shifted << bucket_bits


def _extract_tails(suffixes: np.ndarray, tail_dtype: type) -> np.ndarray:
    return key_prefix(suffixes, np.iinfo(tail_dtype).bits).astype(tail_dtype)


def _compute_key_ids(
    positions: np.ndarray, shard: np.ndarray | int, layout: ShardLayout
) -> np.ndarray:
    """Return compact 1-based key IDs that are unique across all shards."""
    return 1 + (positions << layout.shard_bits) + shard
