"""Word shingle sets and their b-bit MinHash signatures, used to measure text similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from loadswing.llm.text import (
    TextBatch,
    to_list_array,
    hash_columns,
    owners,
    apply_text_kernel,
    places,
    reduce_by_group,
    sum_by_group,
)

# Bits per signature symbol. The symbols of each chunk are packed into one 64-bit integer.
SYMBOL_BITS = 12
_MAX_CHUNK_SYMBOLS = 5


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words has one
    shingle, and a text with no words has none. The signature is the shortest for which a pair
    exactly at the threshold falls outside `radius` with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 30 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 30 to 100"
            )
        if not 0 <= self.chunk_errors <= 2 or self.miss_rate <= 0:
            raise ValueError("chunk_errors must be from 0 to 2, and miss_rate above 0")

    @property
    def chunk_symbols(self) -> int:
        """Symbols per chunk, targeting a radius of twice the expected distance at the threshold."""
        errors_to_reject = self.chunk_errors + 1
        target_symbols = 50 * errors_to_reject // max(1, 100 - self.percent)
        return min(_MAX_CHUNK_SYMBOLS, max(errors_to_reject, target_symbols))

    @property
    def chunks(self) -> int:
        return next(
            num_chunks
            for num_chunks in count(1)
            if self._beyond(num_chunks) <= self.miss_rate
        )

    @property
    def radius(self) -> int:
        """Maximum Hamming distance guaranteeing a chunk with at most `chunk_errors` mismatches."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def _beyond(self, num_chunks: int) -> float:
        num_symbols = num_chunks * self.chunk_symbols
        match_prob = self.percent / 100
        return sum(
            comb(num_symbols, errors)
            * (1 - match_prob) ** errors
            * match_prob ** (num_symbols - errors)
            for errors in range(num_chunks * (self.chunk_errors + 1), num_symbols + 1)
        )


def fingerprint(text: Column | str, rule: SimilarityRule) -> Column:
    """Return a struct of the shingle set's size `n_shingles`, `digest` and chunked `signature`."""
    num_chunks = rule.chunks
    symbols_per_chunk = rule.chunk_symbols
    # Multiplying by an odd number permutes the odd 32-bit integers.
    multipliers = (
        hash_columns([np.arange(num_chunks * symbols_per_chunk)]).astype(np.uint32) | 1
    )
    shifts = np.arange(symbols_per_chunk, dtype=np.uint64) * SYMBOL_BITS

    def compute_signatures(batch: pa.Array) -> dict[str, object]:
        hashes, offsets = _hash_distinct_shingles(batch, rule.shingle_words)
        odd_hashes = hashes.astype(np.uint32) | 1
        min_hashes = np.stack(
            [
                reduce_by_group(np.minimum, odd_hashes * mult, offsets)
                for mult in multipliers
            ],
            1,
        )
        symbols = hash_columns([min_hashes]) >> np.uint64(64 - SYMBOL_BITS)
        packed = (
            (symbols.reshape(-1, symbols_per_chunk) << shifts)
            .sum(axis=1)
            .view(np.int64)
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": sum_by_group(hashes, offsets).view(np.int64),
            "signature": to_list_array(packed, np.arange(len(offsets)) * num_chunks),
        }

    return apply_text_kernel(
        compute_signatures, text, "n_shingles long, digest long, signature array<long>"
    )


def shingle_set(text: Column | str, rule: SimilarityRule) -> Column:
    """Return a struct of the shingle set's `size`, `digest` and hashed `shingles`."""

    def compute_shingle_sets(batch: pa.Array) -> dict[str, object]:
        hashes, offsets = _hash_distinct_shingles(batch, rule.shingle_words)
        return {
            "size": np.diff(offsets),
            "digest": sum_by_group(hashes, offsets).view(np.int64),
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    return apply_text_kernel(
        compute_shingle_sets, text, "size long, digest long, shingles array<long>"
    )


def _hash_distinct_shingles(
    batch: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBatch.of(pc.ascii_lower(batch))
    words = texts.words()
    text_ids = owners(words.bounds)
    positions = places(words.bounds)
    # Zero-pad each text so that no shingle spans two texts and short texts still fill a shingle.
    padded_indices = np.arange(len(text_ids)) + text_ids * shingle_size
    padded = np.zeros(len(text_ids) + (len(batch) + 1) * shingle_size, np.uint64)
    padded[padded_indices] = texts.hashes(words.starts, words.ends)
    window_hashes = hash_columns(
        [padded[shift : shift - shingle_size] for shift in range(shingle_size)]
    )

    is_shingle_start = (positions + shingle_size <= np.diff(words.bounds)[text_ids]) | (
        positions == 0
    )
    hashes = window_hashes[padded_indices[is_shingle_start]]
    text_ids = text_ids[is_shingle_start]
    is_first = ~pd.Index(hashes + text_ids.view(np.uint64)).duplicated()
    return hashes[is_first], np.searchsorted(
        text_ids[is_first], np.arange(len(batch) + 1)
    )
