"""Train an unpruned Kneser-Ney model from the n-gram counts of a corpus.

Tasks count n-grams locally and shuffle them to shards in compact blocks, partitioned by a hash of
the whole n-gram so that frequent words and phrases cause no skew. Each shard's blocks are
aggregated into one sorted hash array. When there are so many shards that blocks would shrink to
single n-grams, they are first partitioned into coarse hash ranges, merged, and then shuffled again.
As a result, neither a task's input size nor its block count grows with the corpus.

For a lower-order n-gram, Kneser-Ney needs its number of distinct predecessors and the counts of its
extensions. Both are initialized from its raw count, as if every higher-order n-gram occurred once.
Only the few that occur more often emit corrections to the order below, so orders are processed from
highest to lowest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadswing.llm.byte_planes import pack_blocks, unpack_blocks
from loadswing.llm.hash_arrays import (
    COUNTS_PER_KEY,
    HashArrayWriter,
    ShardLayout,
    group_by_prefix,
    distribute_to_executors,
)
from loadswing.llm.ngram_model import (
    MANIFEST_FILE,
    SLICE_BYTES,
    NgramLevel,
    NgramModel,
    get_tail_dtype,
    tokenize_batch,
)
from loadswing.llm.shipping import broadcast_with_code
from loadswing.llm.text import hash_columns, readable, iter_slices, windows
from loadswing.operators.kernels import iter_chunk_bounds, map_groups, rebatch_by_group
from loadswing.session import setting
from loadswing.sources.files import (
    make_folder,
    materialize,
    create_scratch_folder,
    write_json,
)

# A block holds `size` n-grams as columns of token ids, with their counts or their corrections.
# Until the final shuffle, `shard` identifies a range of shards.
_BLOCK_SCHEMA = "shard int, size long, grams binary, numbers binary, corrects boolean"
# Non-block rows hold a file's name, its last shard and its count-of-counts (n-grams with a count of
# 1, 2, 3, 4 and 5+), followed by the sum of the counts.
_RESULT_SCHEMA = f"{_BLOCK_SCHEMA}, file string, tally array<long>"

_TEXT_BYTES_PER_SHARD = 6 * 2**20
_LEAST_SHARD_BITS = 3
# One shuffle narrows the range of a block's hashes by at most this many bits.
_MOST_BITS_PER_SHUFFLE = 12
# Used when there are too few n-grams to estimate discounts.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def train_ngram_model(
    documents: DataFrame, order: int = 3, folder: str | None = None
) -> NgramModel:
    """Train a model of the given `order` on `text`. Nulls count as empty; duplicates are included.

    The model is saved to `folder` for `NgramModel.load`, or by default to a scratch folder that
    lasts until the application ends. It uses about seven bytes per distinct n-gram.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark, "ngrams")
    row_count, text_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    shard_bits = max(
        _LEAST_SHARD_BITS, ((text_bytes or 0) // _TEXT_BYTES_PER_SHARD).bit_length()
    )
    texts = documents.select(readable("text").alias("text"))

    model = NgramModel(ShardLayout.of(shard_bits), [None] * (order + 1))
    emitted_blocks = []
    for length in (0, *range(order, 0, -1)):
        # The vocabulary level emits unigram counts; the other levels emit count corrections.
        blocks = (
            emitted_blocks[0] if length == 1 else _count_ngrams(texts, model, length)
        )
        if 0 < length < order:
            blocks = blocks.union(emitted_blocks[-1])
        level_folder = make_folder(spark, f"{folder}/level-{length}-{uuid.uuid4().hex}")
        with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
            spark, _ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES)
        ):
            results = materialize(
                _aggregate_and_write_level(blocks, length, level_folder, model.layout),
                "ngrams",
            )
        model.levels[length] = _build_level(
            results, level_folder, model.layout, row_count * (length < 2)
        )
        emitted_blocks.append(results.where(F.isnull("file")).drop("file", "tally"))
        distribute_to_executors(spark, level_folder)

    model.train_tokens, *count_of_counts = model.levels[0].totals
    model.distinct_tokens = sum(count_of_counts)
    manifest = {
        name: value for name, value in asdict(model).items() if name != "_mapped"
    }
    write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)
    return model


def get_shuffle_prefix_bits(layout: ShardLayout) -> list[int]:
    """Return the number of leading hash bits used to partition n-grams in each shuffle."""
    num_shuffles = ceil(layout.shard_bits / _MOST_BITS_PER_SHUFFLE)
    return [
        layout.shard_bits * step // num_shuffles for step in range(1, num_shuffles + 1)
    ]


def _count_ngrams(texts: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """Return blocks of raw counts for n-grams of `length`, or for token hashes if it is 0."""
    broadcast_model = broadcast_with_code(texts.sparkSession, model)
    prefix_bits = get_shuffle_prefix_bits(model.layout)[0]

    def count_slice(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, tokens, bounds = tokenize_batch(batch)
        if length == 0:
            return hashes[None], np.bincount(tokens)[None]
        grams = windows(
            broadcast_model.value.identify(hashes)[0][tokens], bounds, length
        )[1]
        order, starts = _group(hash_columns(grams))
        unique_indices = order[starts]
        return (
            np.stack([ids[unique_indices] for ids in grams]),
            np.diff(starts, append=len(order))[None],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"], SLICE_BYTES):
                yield _encode_blocks(
                    *count_slice(batch["text"][text_slice]), prefix_bits
                )

    return texts.mapInArrow(count_partition, _BLOCK_SCHEMA)


def _merged(blocks: DataFrame, width: int, num_salts: int, next_bits: int) -> DataFrame:
    """Pre-aggregate each hash range in `num_salts` roughly shard-sized groups, then subdivide it."""

    def merge_group(group: pa.Table) -> pa.RecordBatch:
        sizes = group["size"].to_numpy()
        is_correction = group["corrects"][0].as_py()
        grams = unpack_blocks(group["grams"], sizes, width)
        counts = unpack_blocks(
            group["numbers"], sizes, COUNTS_PER_KEY if is_correction else 1
        )
        order, starts = _group(hash_columns(grams))
        sums = np.add.reduceat(
            counts.take(order, axis=1), starts, axis=1, dtype=np.uint64
        )
        return _encode_blocks(
            grams.take(order[starts], axis=1), sums, next_bits, is_correction
        )

    def merge_groups(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        return pa.Table.from_batches(
            merge_group(table[start:end]) for start, end in iter_chunk_bounds(bounds)
        )

    salted = blocks.withColumn(
        "portion", F.pmod(F.xxhash64("grams", "numbers"), F.lit(num_salts))
    )
    return map_groups(
        salted, ["shard", "portion", "corrects"], merge_groups, _BLOCK_SCHEMA
    )


def _aggregate_and_write_level(
    blocks: DataFrame, length: int, folder: str, layout: ShardLayout
) -> DataFrame:
    """Write a level's files. Return their names and count statistics, and blocks for later levels."""
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    shards_per_file = layout.shards_per_file
    prefix_bits = get_shuffle_prefix_bits(layout)
    for bits, next_bits in pairwise(prefix_bits):
        blocks = _merged(
            blocks, max(1, length), 2 ** (layout.shard_bits - bits), next_bits
        )

    def pad_to_result_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = [
            pa.nulls(len(batch), dtype) for dtype in schema.types[batch.num_columns :]
        ]
        return pa.record_batch([*batch.columns, *null_columns], schema=schema)

    def write_file(shards: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        count_stats = np.zeros(6, np.int64)
        with closing(HashArrayWriter(folder, layout, get_tail_dtype(length))) as writer:
            for table in shards:
                shard = table["shard"][0].as_py()
                keys, grams, raw_counts, counts = _sum_blocks(table, max(1, length))
                ids = writer.add(shard, keys, counts)
                count_stats += [
                    *np.bincount(counts[0].clip(1, 5), minlength=6)[1:],
                    counts[0].sum(),
                ]
                if length == 0:
                    yield pad_to_result_schema(
                        _encode_blocks(ids[None], raw_counts[None], prefix_bits[0])
                    )
                elif length > 1:
                    corrections = _compute_count_corrections(
                        grams, raw_counts, counts[0]
                    )
                    yield pad_to_result_schema(
                        _encode_blocks(*corrections, prefix_bits[0], corrects=True)
                    )
        file_metadata = {"shard": shard, "file": writer.name, "tally": count_stats}
        yield pa.RecordBatch.from_pylist([file_metadata], schema)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            table.slice(start, end - start)
            for table, bounds in rebatch_by_group(batches, ["shard"])
            for start, end in iter_chunk_bounds(bounds)
        )
        for _, file_shards in groupby(
            shards, lambda table: table["shard"][0].as_py() // shards_per_file
        ):
            yield from write_file(file_shards)

    by_file = blocks.repartitionById(
        2**layout.file_bits, F.expr(f"int(shard div {shards_per_file})")
    )
    return by_file.sortWithinPartitions("shard").mapInArrow(write_files, _RESULT_SCHEMA)


def _sum_blocks(blocks: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Aggregate a shard into sorted keys with their n-grams, raw counts and five model counts."""
    blocks = blocks.sort_by("corrects")
    sizes = blocks["size"].to_numpy()
    num_raw_blocks = np.count_nonzero(~blocks["corrects"].to_numpy())
    grams = unpack_blocks(blocks["grams"], sizes, width)
    keys = hash_columns(grams)
    order, starts = _group(keys)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    keys, grams = keys[order[starts]], grams.take(order[starts], axis=1)

    def sum_by_key(columns: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(columns), len(keys)), np.int64)
        for total, column in zip(totals, columns):
            np.add.at(total, key_indices, column.astype(np.int64))
        return totals

    occurrences = unpack_blocks(
        blocks["numbers"][:num_raw_blocks], sizes[:num_raw_blocks], 1
    )
    corrections = unpack_blocks(
        blocks["numbers"][num_raw_blocks:], sizes[num_raw_blocks:], COUNTS_PER_KEY
    )
    raw_counts = sum_by_key(occurrences, group_ids[: occurrences.size])[0]
    counts = sum_by_key(corrections, group_ids[occurrences.size :])
    np.subtract(raw_counts, counts[:3], out=counts[:3])
    return keys, grams, raw_counts, counts


def _compute_count_corrections(
    grams: np.ndarray, plain: np.ndarray, adjusted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute corrections to the five counts of each repeated n-gram's suffix and prefix.

    `plain` holds the n-grams' raw counts. The first three corrections are subtracted from the raw
    count of the suffix or prefix, and the last two are summed from zero.
    """
    repeated = np.flatnonzero(plain > 1)
    grams = grams[:, repeated]
    plain = plain[repeated]
    adjusted = adjusted[repeated]
    zeros = np.zeros_like(plain)
    suffix_corrections = np.stack([plain - 1, zeros, zeros, zeros, zeros])
    prefix_corrections = np.stack(
        [zeros, plain - adjusted, plain - (adjusted == 1), adjusted == 2, adjusted > 2]
    )
    return np.hstack([grams[1:], grams[:-1]]), np.hstack(
        [suffix_corrections, prefix_corrections]
    )


def _build_level(
    results: DataFrame, folder: str, layout: ShardLayout, starts: int
) -> NgramLevel:
    """Collect a level's files and estimate discounts, excluding the never-predicted start token."""
    files = [None] * 2**layout.file_bits
    count_stats = np.zeros(6, np.int64)
    for shard, file, file_stats in (
        results.select("shard", "file", "tally").dropna().collect()
    ):
        files[shard // layout.shards_per_file] = file
        count_stats += file_stats
    if starts:
        count_stats[[min(starts, 5) - 1, 5]] -= (1, starts)
    totals = [count_stats[5], count_stats[0], count_stats[1], count_stats[2:5].sum()]
    return NgramLevel(
        folder,
        files,
        _estimate_discounts(count_stats[:4].tolist()),
        list(map(int, totals)),
    )


def _estimate_discounts(count_of_counts: list[int]) -> list[float]:
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        n - (n + 1) * base_discount * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and each distinct key's start offset in sorted order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    return order, np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))


def _encode_blocks(
    grams: np.ndarray, numbers: np.ndarray, shard_bits: int, corrects: bool = False
) -> pa.RecordBatch:
    order, shards, bounds = group_by_prefix(hash_columns(grams), shard_bits)
    return pa.record_batch(
        {
            "shard": shards,
            "size": np.diff(bounds),
            "grams": pack_blocks(_downcast(grams).take(order, axis=1), bounds),
            "numbers": pack_blocks(_downcast(numbers).take(order, axis=1), bounds),
            "corrects": np.full(len(shards), corrects),
        }
    )


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False)
