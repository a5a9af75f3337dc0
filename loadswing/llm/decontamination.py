"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Text is tokenised into words: runs of digits, letters and non-ASCII characters, with A to Z
lowercased. Spark splits the benchmark into sliding windows (word n-grams). The automaton matches on
vocabulary IDs, so it stays small regardless of word length and only matches whole words.
It scans each document once, and matches are mapped back to offsets in the original text.
Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.llm.frames import unpack_row, pack_row
from loadswing.llm.shipping import broadcast_with_code
from loadswing.llm.text import (
    Spans,
    TextBatch,
    to_list_array,
    sizes_to_offsets,
    lower_ascii,
    owners,
    apply_text_kernel,
    places,
    readable,
)
from loadswing.operators.kernels import iter_chunk_bounds
from loadswing.sources.files import ScratchTableChain, materialize

WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 256 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maps each byte to its normalised value; 0 marks a word separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)
# The automaton searches a node's edges linearly, so word IDs are encoded as a few small-base digits.
_DIGITS = 3
_NODE_BYTES = 80
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, items array<string>"


def build_benchmark_windows(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return distinct (`item`, `window`) pairs of `window_words` normalised, space-joined words.

    Each of `fields`, such as a question and its answer, is windowed separately. A field with fewer
    words yields a single window, and one that is null or has no words yields none. `item` is
    `item_id` cast to string, so rows that share an ID count as one item.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    item = F.col("item_id").cast("string").alias("item")
    texts = benchmark.select(
        item, F.explode(F.array(*map(readable, fields))).alias("text")
    )
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(_WORD_PATTERN), 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda pos: F.array_join(F.slice("words", pos, window_words), " ")
    )
    exploded = texts.withColumn("words", words).select(
        "item", F.explode(windows).alias("window")
    )
    return exploded.filter(F.col("window") != "").distinct()


def find_contamination(
    documents: DataFrame, windows: DataFrame, automaton_bytes: int = MAX_AUTOMATON_BYTES
) -> DataFrame:
    """Scan the `text` column and add `n_words`, `n_hit`, `spans`, `items` and `contaminated`.

    A word is a hit if it is part of a match for a window from `build_benchmark_windows`. A span is
    a maximal run of hits, given as zero-based ranges of words [`first_word`, `end_word`) and of
    characters [`start`, `end`) in the original text. `items` is the sorted list of matched items; a
    null item produces hits but is not listed. Null text has no words, duplicate rows each get the
    same result, empty input gives empty output, and nothing matches if `windows` is empty.

    The automaton's size is estimated first. If it would exceed `automaton_bytes` on a worker, the
    windows are partitioned across several automata that scan the corpus sequentially, with the same
    result.
    """
    spark, windows = documents.sparkSession, materialize(windows, "windows")
    num_shards = max(1, ceil(_estimate_automaton_bytes(windows) / automaton_bytes))
    shard_id = F.pmod(F.xxhash64("item", "window"), F.lit(num_shards))

    def broadcast_scanner(shard: int) -> Broadcast:
        return broadcast_with_code(
            spark, _WindowScanner.of(windows.filter(shard_id == shard).toArrow())
        )

    rows = documents.select(pack_row(documents))
    scratch_tables = ScratchTableChain(spark)
    for shard in range(1, num_shards):
        scanner = broadcast_scanner(shard)
        rows = scratch_tables.store("scanned", partial(_scan_rows, rows, scanner))
        scanner.destroy()
    rows = _scan_rows(rows, broadcast_scanner(0))

    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    flagged = rows.select(
        "_row", "found.*", n_hit.alias("n_hit"), (n_hit > 0).alias("contaminated")
    )
    return unpack_row(
        flagged, documents, ["n_words", "n_hit", "spans", "items", "contaminated"]
    )


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Remove the spans found by `find_contamination`. Clean or null text is returned unchanged."""
    starts = F.array_prepend(F.col(spans)["end"], F.lit(0).cast("long"))
    ends = F.array_append(F.col(spans)["start"], F.length(readable(text)).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda pos, end: F.substr(readable(text), pos + 1, end - pos)
    )
    return F.when(F.size(spans) > 0, F.concat_ws("", segments)).otherwise(F.col(text))


def count_leaked_items(scan_results: DataFrame) -> DataFrame:
    """Count the `documents` matching each `item` in the output of `find_contamination`."""
    matched_items = scan_results.select(F.explode("items").alias("item"))
    return matched_items.groupBy("item").agg(F.count("*").alias("documents"))


@dataclass(frozen=True)
class _WindowScanner:
    """Matches text against distinct windows, each stored as `symbols` and the IDs of its `items`.

    A word's symbol is its index in `vocabulary` plus 1. Symbol 0 never appears in a window.
    """

    vocabulary: pa.Array
    symbols: pa.ListArray
    item_names: pa.Array
    items: pa.ListArray

    @classmethod
    def of(cls, windows: pa.Table) -> _WindowScanner:
        names = pc.unique(windows["item"]).drop_null().sort()
        indexed = windows.append_column("number", pc.index_in(windows["item"], names))
        distinct = indexed.group_by("window").aggregate([("number", "distinct")])
        words = pc.split_pattern(distinct["window"].combine_chunks(), " ")
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        symbols = to_list_array(pc.add(encoded.indices, 1), words.offsets.to_numpy())
        return cls(
            encoded.dictionary,
            symbols,
            names,
            distinct["number_distinct"].combine_chunks(),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded = self._spelt(self.symbols.values.to_numpy())
        for window_id, (start, end) in enumerate(
            iter_chunk_bounds(self.symbols.offsets.to_numpy())
        ):
            automaton.add_word(encoded[_DIGITS * start : _DIGITS * end], window_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _digits(self) -> np.ndarray:
        """The digits of each symbol. Positions use disjoint ranges, so no match starts mid-word."""
        symbols = np.arange(len(self.vocabulary) + 1)
        position = np.arange(_DIGITS)
        base = int(len(symbols) ** (1 / _DIGITS)) + 1
        return (symbols[:, None] // base**position % base + base * position).astype(
            "<u2"
        )

    def _spelt(self, symbols: np.ndarray) -> str:
        return self._digits.take(symbols, axis=0).tobytes().decode("utf-16-le")

    def scan(self, batch: pa.Array) -> dict[str, object]:
        texts = TextBatch.of(batch)
        normalized = np.frombuffer(
            texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words = texts.runs(normalized != 0)
        last_words, window_ids = self._matches(
            self._symbols_of(normalized, words), words.bounds
        )
        offsets = self.symbols.offsets.to_numpy()
        first_words = last_words + 1 - (offsets[window_ids + 1] - offsets[window_ids])
        return {
            "n_words": np.diff(words.bounds),
            "spans": _merge_match_spans(texts, words, first_words, last_words),
            "items": self._items_met(
                owners(words.bounds)[last_words], window_ids, len(batch)
            ),
        }

    def _symbols_of(self, normalized: np.ndarray, words: Spans) -> np.ndarray:
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(words.ends - words.starts), normalized[normalized != 0]),
        )
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(words.starts), [None, *buffers]
        )
        return pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy() + 1

    def _matches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and the window ID of every match.

        Each text is terminated with symbol 0, and each run of unknown words collapses to a single 0.
        """
        delimited = np.insert(symbols, bounds[1:], 0)
        scan_indices = np.flatnonzero(delimited | np.roll(delimited, 1))
        matches = (
            self._automaton.iter(self._spelt(delimited[scan_indices]))
            if len(self.symbols)
            else ()
        )
        ends, window_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        positions = scan_indices[ends // _DIGITS]
        return (
            positions
            - np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), positions),
            window_ids,
        )

    def _items_met(
        self, text_ids: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_ids, window_ids = _distinct_pairs(text_ids, window_ids)
        offsets = self.items.offsets.to_numpy()
        bounds = sizes_to_offsets(offsets[window_ids + 1] - offsets[window_ids])
        match_ids = owners(bounds)
        item_ids = self.items.values.to_numpy()[
            offsets[window_ids[match_ids]] + places(bounds)
        ]
        text_ids, item_ids = _distinct_pairs(text_ids[match_ids], item_ids)
        return to_list_array(
            self.item_names.take(item_ids),
            np.searchsorted(text_ids, np.arange(num_texts + 1)),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 2**32)


def _merge_match_spans(
    texts: TextBatch, words: Spans, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches and convert byte offsets to character offsets."""
    num_bins = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(first_words, None, num_bins)
        - np.bincount(last_words + 1, None, num_bins)
    )
    hits = np.flatnonzero(coverage)
    text_ids = owners(words.bounds)[hits]
    is_span_start = np.diff(hits + text_ids, prepend=-2) > 1
    first = hits[is_span_start]
    last = hits[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]

    continuation_offsets = np.flatnonzero(~texts.opens_character())

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(texts.bounds[text_ids])
    spans = {
        "first_word": first - words.bounds[text_ids],
        "end_word": last + 1 - words.bounds[text_ids],
        "start": to_char_offsets(words.starts[first]) - text_starts,
        "end": to_char_offsets(words.ends[last]) - text_starts,
    }
    bounds = np.searchsorted(text_ids, np.arange(len(texts.bounds)))
    return to_list_array(pa.record_batch(spans).to_struct_array(), bounds)


def _estimate_automaton_bytes(windows: DataFrame) -> int:
    """Estimate the automaton size in bytes. This is an upper bound, as common prefixes share nodes."""
    num_nodes = _DIGITS * (F.regexp_count("window", F.lit(" ")).cast("long") + 1)
    size = _NODE_BYTES * num_nodes + F.octet_length(F.concat_ws("", "item", "window"))
    return windows.agg(F.sum(size)).first()[0] or 0


def _scan_rows(rows: DataFrame, scanner: Broadcast) -> DataFrame:
    """Scan each `_row` with one automaton and merge its matches with any already in `found`."""
    new_matches = apply_text_kernel(
        lambda batch: scanner.value.scan(batch), F.col("_row.text"), _MATCH_SCHEMA
    )
    merged = (
        _merge_matches(F.col("found"), F.col("new"))
        if "found" in rows.columns
        else F.col("new")
    )
    return rows.withColumn("new", new_matches).select("_row", merged.alias("found"))


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the matches of two automata on the same text."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        extended = last
        for field in ("end_word", "end"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    sorted_spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_span).alias(
            "spans"
        ),
        F.sort_array(F.array_union(left["items"], right["items"])).alias("items"),
    )
