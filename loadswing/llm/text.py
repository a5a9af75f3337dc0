"""Vectorized word splitting, line splitting and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace. Words, lines and n-grams are compared by
64-bit hashes, which are deterministic across machines and runs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadswing.functions.values import as_column

# Process texts in slices of about this size so that the arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# Bit flags returned by `TextBatch.kinds`.
LETTER, CAPITAL, DIGIT = 1, 2, 4

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a batch. Spans bounds[i]:bounds[i + 1] belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 bytes of newline-terminated texts. Text i starts at bounds[i]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (0x20 or 0x09 to 0x0D)."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def opens_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def is_any_of(self, characters: bytes) -> np.ndarray:
        return self._translate([byte in characters for byte in range(256)]).view(bool)

    def kinds(self) -> np.ndarray:
        """Return the `LETTER`, `CAPITAL` and `DIGIT` flags of each byte's Unicode character."""
        flags = self._translate([_classify_code_point(byte) for byte in range(256)])
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii_indices]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        uniques, inverse = np.unique(code_points, return_inverse=True)
        unique_flags = np.array(
            [_classify_code_point(code_point) for code_point in uniques.tolist()],
            np.uint8,
        )
        flags[non_ascii_indices] = unique_flags[inverse][np.cumsum(encoded >= 0xC0) - 1]
        return flags

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous spans where `mask` is true. It must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[::2].copy(), edges[1::2].copy())

    def words(self) -> Spans:
        return self.runs(self.in_word())

    def split_after(self, is_delimiter: np.ndarray) -> Spans:
        """Split into spans after each delimiter. `is_delimiter` must be true at every newline."""
        ends = np.flatnonzero(is_delimiter) + 1
        return self._spans(np.append(0, ends)[:-1], ends)

    def lines(self) -> Spans:
        return self.split_after(self.data == 0x0A)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text where `mask` is true."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the content of each byte range, reading it in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = ends - starts
        sums = block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        sums += lengths.view(np.uint64) * _GOLDEN_GAMMA

        long_span_ids = np.flatnonzero(lengths > 8)
        tail_offsets = sizes_to_offsets((lengths[long_span_ids] - 1) // 8)
        span_ids = long_span_ids[owners(tail_offsets)]
        byte_offsets = 8 * places(tail_offsets) + 8
        blocks = block_view[starts[span_ids] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        sums[long_span_ids] += sum_by_group(
            mix64(blocks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA), tail_offsets
        )
        return mix64(sums)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def _translate(self, table: Sequence[int]) -> np.ndarray:
        return np.frombuffer(bytearray(self.data).translate(bytes(table)), np.uint8)


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    is_letter = category[0] in "LM"
    return (
        LETTER * is_letter | CAPITAL * (category == "Lu") | DIGIT * (category == "Nd")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash integer columns row by row. The result depends on the column order."""
    hashes = _GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(column.astype(np.uint64, copy=False) + hashes)
    return hashes


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(keys)
    representative_indices = np.empty(len(uniques), np.int64)
    representative_indices[codes] = np.arange(len(keys))
    return codes, representative_indices


def windows(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, list]:
    """Return the start indices and column-wise values of the sliding windows within each group."""
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(size, len(values) + size) <= group_ends)
    return starts, [values[shift:][starts] for shift in range(size)]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_by_group(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values of each group with `ufunc`. Empty groups yield 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_by_group(np.add, values, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per group, for returning an array column from a kernel."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `slice_bytes` bytes."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def readable(text: Column | str) -> Column:
    """Sanitize kernel input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def apply_text_kernel(
    kernel: Callable[[pa.Array], Mapping[str, object]],
    text: Column | str,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Run `kernel` on slices of texts in an Arrow UDF, returning a struct matching `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            kernel(texts[text_slice]) for text_slice in iter_slices(texts, slice_bytes)
        )
        batches = (
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Kernels are deterministic. The flag only stops Spark from re-evaluating the UDF for a filter.
    return F.arrow_udf(apply, schema).asNondeterministic()(readable(text))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""

    def count_words(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"words": np.diff(TextBatch.of(texts).words().bounds)}

    return apply_text_kernel(count_words, text, "words long")["words"]
