"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. If space remains, its smallest chunk is
replaced with the two unpacked chunks that best fit the resulting gap.

Chunks of equal length are interchangeable, so the algorithm needs only a length histogram, and a
packing pattern can be repeated until too few chunks of some length remain. The result matches a
sequential run over the whole corpus, using a histogram with at most `capacity` entries. Spark then
assigns row numbers within each length and maps each row number to a slot in the plan. Slots and
sequence IDs are both permuted to spread out copies of a document and sequences that share a
pattern.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import quoted, row_hash
from loadswing.llm.frames import add_row_number_by_hash
from loadswing.llm.shipping import broadcast_with_code
from loadswing.llm.text import sizes_to_offsets, owners, places, readable, iter_slices
from loadswing.llm.tokenizing import Encoder
from loadswing.operators.joins import lookup
from loadswing.sources.files import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = "length pieces stride first_number numbers per_sequence first_sequence first_offset".split()
# Strides as fractions of the index range. Irrational fractions spread adjacent indices most evenly.
_SEAT_STRIDE = (5**0.5 - 1) / 2
_SEQUENCE_STRIDE = 2**0.5 - 1
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` (token offset in
    the document), `length` and `ids` (little-endian uint32). Only a document's first chunk can be
    shorter than `capacity`. Null or empty text yields just `end_id`, and duplicate rows yield
    duplicate chunks. Executors do not need access to the tokenizer file.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = broadcast_with_code(documents.sparkSession, Encoder(tokenizer_file))
    eos = np.array([end_id], _TOKEN_ID_DTYPE)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                texts = batch["text"][row_slice].to_pylist()
                token_ids = [
                    np.concatenate([encoder.value.encode(text), eos]) for text in texts
                ]
                yield _chunk_token_ids(batch["doc_id"][row_slice], token_ids, capacity)

    texts = documents.select(F.col("doc_id").cast("long"), readable("text")).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's `sequence_id` (contiguous from 0) and its `offset` in that sequence.

    All rows are packed, including duplicates, and empty input gives empty output. The result is
    independent of partitioning. Raises `ValueError` unless every `length` is between 1 and
    `capacity`. Other columns are shuffled once, so drop `ids` first if only the layout is needed.
    """
    row_struct = F.struct(*map(quoted, chunks.columns)).alias("row")
    chunk_hash = row_hash(chunks.schema).alias("identity")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    materialized = materialize(
        chunks.select(row_struct, chunk_hash, length.alias("length")), "pieces"
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")

    slots, num_sequences = _plan_slots(histogram, capacity)
    numbered = add_row_number_by_hash(materialized, "length", ["identity"], "number")
    joined = lookup(
        numbered, chunks.sparkSession.createDataFrame(slots), ["length"], "inner"
    )
    slot = _permute_index(F.col("number"), F.col("stride"), F.col("pieces")) - F.col(
        "first_number"
    )
    planned_id = F.expr("first_sequence + seat div per_sequence")
    sequence_id = _permute_index(
        planned_id, _find_coprime_stride(num_sequences, _SEQUENCE_STRIDE), num_sequences
    )
    packed = (
        joined.withColumn("seat", slot)
        .filter("seat >= 0 AND seat < numbers")
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", F.expr("first_offset + seat % per_sequence * length"))
            .alias("row")
        )
    )
    return packed.select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per training sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def write_sequences(packed: DataFrame, output_dir: str) -> DataFrame:
    """Write `assemble_sequences` output as a new Parquet table, each file sorted by ID, and return it."""
    sequences = assemble_sequences(packed).sortWithinPartitions("sequence_id")
    sequences.write.parquet(output_dir)
    return packed.sparkSession.read.schema(sequences.schema).parquet(output_dir)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of sequences using it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available, pattern, gap = remaining.copy(), Counter(), capacity
        while (candidates := np.flatnonzero(available[: gap + 1])).size:
            length = int(candidates[-1])
            pattern[length] = min(int(available[length]), gap // length)
            available[length] -= pattern[length]
            gap -= pattern[length] * length
        smallest = min(pattern)
        # Never swap out the only chunk: nothing fits with it, so it needs its own sequence anyway.
        if pattern.total() > 1 and (
            pair := _find_best_fit_pair(available, smallest, smallest + gap)
        ):
            pattern = pattern - Counter([smallest]) + Counter(pair)
            np.subtract.at(available, list(pair), 1)
        repeats = 1 + min(
            int(available[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _find_best_fit_pair(
    available: np.ndarray, lower_bound: int, capacity: int
) -> tuple[int, int] | None:
    """Return the two available lengths with the largest sum in (lower_bound, capacity], or None."""
    lengths = np.flatnonzero(available[:capacity])
    shorter_idx = np.arange(len(lengths))
    longer_idx = np.searchsorted(lengths, capacity - lengths, side="right") - 1
    is_valid = (longer_idx > shorter_idx) | (
        (longer_idx == shorter_idx) & (available[lengths] > 1)
    )
    sums = np.where(is_valid, lengths + lengths[longer_idx], 0)
    if sums.max(initial=0) <= lower_bound:
        return None
    # Break ties with the most balanced pair, which saves the shortest chunks for later gaps.
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[longer_idx[best_idx]]), int(lengths[best_idx])


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> tuple[pa.Table, int]:
    """Return the slot assignments, one row per (pattern, length), and the total sequence count."""
    rows, assigned, num_sequences = [], Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            length_fields = (
                length,
                histogram[length],
                _find_coprime_stride(histogram[length], _SEAT_STRIDE),
            )
            rows.append(
                (
                    *length_fields,
                    assigned[length],
                    count * repeats,
                    count,
                    num_sequences,
                    offset,
                )
            )
            assigned[length] += count * repeats
            offset += count * length
        num_sequences += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns))), num_sequences


def _find_coprime_stride(size: int, fraction: float) -> int:
    """Return a stride near `fraction * size` that is coprime to `size`, so it visits every index."""
    return next(
        stride
        for stride in range(round(fraction * size), size + 2)
        if gcd(stride, size) == 1
    )


def _permute_index(index: Column, stride: Column | int, size: Column | int) -> Column:
    return (index.cast("decimal(19)") * stride % size).cast("long")


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    sizes = np.array([len(ids) for ids in token_ids])
    extra_chunks = (sizes - 1) // capacity
    bounds = sizes_to_offsets(extra_chunks + 1)
    doc_idx = owners(bounds)
    chunk_idx = places(bounds)
    end = (sizes - extra_chunks * capacity)[doc_idx] + chunk_idx * capacity
    start = np.maximum(end - capacity, 0)
    offsets = pa.py_buffer(sizes_to_offsets(end - start) * _TOKEN_ID_DTYPE.itemsize)
    data = pa.py_buffer(np.concatenate(token_ids, dtype=_TOKEN_ID_DTYPE))
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_idx), [None, offsets, data]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": chunks.cast(pa.binary()),
        }
    )
