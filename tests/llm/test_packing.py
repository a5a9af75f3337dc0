from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadswing.llm.packing import (
    best_two_fit,
    tokenize_and_chunk,
    assemble_sequences,
    pack_chunks,
)
from loadswing.llm.queries import packed_sequences, build_sequence_layout
from loadswing.llm.tokenizing import Encoder
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


@given(st.lists(st.tuples(st.integers(1, 24), st.integers(1, 9)), max_size=10))
@settings(deadline=None, max_examples=300)
def test_histogram_packing_matches_per_chunk_reference(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    patterns = best_two_fit(Counter(lengths), 24)
    bins = [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]
    assert bins == reference_bin_packing(lengths, 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    patterns = list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert patterns == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


@given(st.text() | st.text(" \n\t'stdlmrev1é."))
@settings(deadline=None, max_examples=500)
def test_encoder_matches_tokenizer_ids(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


def test_encoder_handles_special_tokens_long_whitespace_and_other_tokenizers(
    encoder, ids_of, tokenizer_file
):
    for text in ("a <|endoftext|> b", " " * 1_100_000 + "x"):
        assert encoder.encode(text).tolist() == ids_of(text)
    word_bpe_file = tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k")
    expected = (
        Tokenizer.from_file(word_bpe_file)
        .encode("Two Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(word_bpe_file).encode("Two Words").tolist() == expected


def test_documents_round_trip_through_packed_sequences(session, tokenizer_file, ids_of):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(200)]
    documents = with_conflicting_columns(make_documents(session, texts))
    chunks = tokenize_and_chunk(
        documents.union(documents), tokenizer_file, capacity=64, end_id=2
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 64 * 4

    rows = packed_df.collect()
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    assert set(Counter((row.doc_id, row.piece) for row in rows).values()) == {2}
    rebuilt_ids = defaultdict(list)
    for row in sorted(rows)[::2]:
        assert row.start == len(rebuilt_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        rebuilt_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert rebuilt_ids == {
        doc_id: [*ids_of(text), 2] for doc_id, text in enumerate(texts)
    }


def test_layout_is_independent_of_partitioning(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 7, 1 + id % 30) AS length"
    )
    layouts = (sorted(pack_chunks(chunks.repartition(n), 32).collect()) for n in (1, 5))
    assert next(layouts) == next(layouts)


def test_duplicate_adjacency_rate_is_close_to_random(spark):
    chunks = spark.range(4000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 64) AS length"
    )
    packed_df = pack_chunks(chunks.union(chunks), 64)
    gaps = packed_df.groupBy("doc_id").agg(
        (F.max("sequence_id") - F.min("sequence_id")).alias("gap")
    )
    # With about 4,000 sequences, random placement would put about three duplicate pairs
    # in the same or adjacent sequences.
    assert gaps.filter("gap <= 1").count() <= 12


def test_sample_corpus_packing_is_near_optimal(spark, data_dir, ids_of):
    sample_dir = str(data_dir / "sf0.01")
    documents = read_table(spark, sample_dir, "documents").collect()
    token_ids = {row.doc_id: [*ids_of(row.text), 2] for row in documents}
    sequences = defaultdict(list)
    for row in packed_sequences(spark, sample_dir).orderBy("offset").collect():
        expected_ids = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, length = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and length <= 1024
    assert len(sequences) <= 1.02 * ceil(sum(map(len, token_ids.values())) / 1024)


def test_accepts_empty_table_and_rejects_oversized_chunk(spark):
    assert build_sequence_layout(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(make_df(spark, [(9,)], "length long"), 8)
