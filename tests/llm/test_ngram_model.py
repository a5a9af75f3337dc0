from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import closing
from math import log10
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from loadswing.llm import ngram_counts, ngram_model
from loadswing.llm.byte_planes import pack_blocks, unpack_blocks
from loadswing.llm.hash_arrays import (
    HashArray,
    HashArrayWriter,
    ShardLayout,
    key_prefix,
)
from loadswing.llm.ngram_counts import get_shuffle_prefix_bits, train_ngram_model
from loadswing.llm.ngram_model import MANIFEST_FILE, NgramModel, score_texts
from loadswing.llm.queries import language_model_scores
from loadswing.sources.files import read_json, write_json
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

START, END = " start", " end"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (START, *split_words(text, lower=True), END)


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.plain = Counter(
            tokens[start : start + length]
            for tokens in map(tokens_of, texts)
            for length in range(1, order + 1)
            for start in range(length == 1, len(tokens) - length + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.plain)
        self.following = defaultdict(dict)
        self.with_count = defaultdict(Counter)
        for ngram, count in self.plain.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = adjusted_count
            self.with_count[len(ngram)][adjusted_count] += 1
        self.outcomes = len(self.following[()]) + 1
        self.tallies = {
            context: Counter(counts.values())
            for context, counts in self.following.items()
        }

    def discount(self, length: int, count: int) -> float:
        n = self.with_count[length]
        discounts = [0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        return [0, *discounts][min(count, 3)]

    def chance(self, ngram: tuple[str, ...]) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / self.outcomes
        )
        if not (count_histogram := self.tallies.get(ngram[:-1])):
            return lower_order_prob
        ngram_count = self.following[ngram[:-1]].get(ngram[-1], 0)
        discount_mass = sum(
            freq * self.discount(len(ngram), count)
            for count, freq in count_histogram.items()
        )
        total = sum(freq * count for count, freq in count_histogram.items())
        return (
            ngram_count
            - self.discount(len(ngram), ngram_count)
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        counts = [self.plain[token,] for token in tokens[1:]]
        total = sum(self.plain[token,] for token in self.following[()]) + self.outcomes
        ngrams = (
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((count + 1) / total) for count in counts),
            sum(log10(self.chance(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order, size", [(1, 60), (2, 60), (3, 60), (5, 60), (3, 0)])
def test_scores_match_reference_model(spark, order, size):
    rng = Random(order)
    seen_texts = [generate_text(rng, rng.randrange(120), 400) for _ in range(size)]
    train_texts = [*seen_texts, *seen_texts[:4], *EDGE_CASE_TEXTS[: len(seen_texts)]]
    texts = [
        *seen_texts[:9],
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50, 900) for _ in range(9)),
    ]
    model = train_ngram_model(
        with_conflicting_columns(make_documents(spark, train_texts)), order
    )
    scored_df = score_texts(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    for row in scored_df.collect():
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-12)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceKneserNeyModel(
        [generate_text(Random(n), 100, 50) for n in range(20)], 3
    )
    for context in [(START,), (START, "ne"), ("ne", "ri"), ("unseen", "ne")]:
        probabilities = (
            model.chance((*context, token))
            for token in [*model.following[()], "unseen"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_reloaded_model_produces_same_scores(spark, tmp_path):
    documents = make_documents(spark, [generate_text(Random(n), 80) for n in range(20)])
    model_dir = str(tmp_path / "my model")
    with pytest.raises(ValueError, match="no finished model"):
        NgramModel.load(spark, model_dir)
    expected = score_texts(
        documents, train_ngram_model(documents, folder=model_dir)
    ).collect()
    assert (
        score_texts(documents, NgramModel.load(spark, model_dir)).collect() == expected
    )


def test_model_on_filesystem_without_mmap_is_copied_to_workers(spark, tmp_path):
    documents = make_documents(spark, [generate_text(Random(n), 80) for n in range(5)])
    expected = score_texts(
        documents, train_ngram_model(documents, 2, str(tmp_path))
    ).collect()
    # Simulate remote storage with a ViewFS mount, which is also readable only through Hadoop.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./kept", tmp_path.as_uri())
    manifest = read_json(spark, f"{tmp_path}/{MANIFEST_FILE}")
    for level in manifest["levels"]:
        level["folder"] = f"viewfs://models/kept/{Path(level['folder']).name}"
    write_json(spark, f"{tmp_path}/{MANIFEST_FILE}", manifest)

    model = NgramModel.load(spark, "viewfs://models/kept")
    assert score_texts(documents, model).collect() == expected
    assert Path(SparkFiles.get(Path(model.levels[2].folder).name)).is_dir()


def test_three_stage_shuffle_to_thousands_of_shards_matches_reference(
    spark, monkeypatch
):
    texts = [generate_text(Random(n), 80) for n in range(20)]
    monkeypatch.setattr(ngram_counts, "_LEAST_SHARD_BITS", 11)
    monkeypatch.setattr(ngram_counts, "_MOST_BITS_PER_SHUFFLE", 4)
    monkeypatch.setattr(ngram_model, "MOST_MAPPINGS", 100)
    model = train_ngram_model(make_documents(spark, texts[:15]))
    assert {len(level.files) for level in model.levels} == {256}
    reference = ReferenceKneserNeyModel(texts[:15], 3)
    for row in score_texts(make_documents(spark, texts), model).collect():
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-12)


def test_task_size_and_shuffle_fanout_stay_bounded_as_corpus_grows():
    for layout in map(ShardLayout.of, range(3, 31)):
        prefix_bits = get_shuffle_prefix_bits(layout)
        assert layout.shards_per_file <= 16 and prefix_bits[-1] == layout.shard_bits
        assert 2 ** np.diff(prefix_bits, prepend=0).max() <= 4096


@pytest.mark.parametrize("tail", [np.uint32, np.uint64])
def test_hash_array_is_memory_mapped_and_finds_only_stored_keys(tmp_path, tail):
    rng = np.random.default_rng(1)
    folder = tmp_path.as_uri()
    layout = ShardLayout(5, 3)
    keys = np.sort(rng.integers(2**61, size=800_000, dtype=np.uint64))
    # Leave one shard empty; the others require 1-, 2- and 4-byte codes.
    stored_indices = np.flatnonzero(key_prefix(keys, 5) != 1)[::2]
    shards = key_prefix(keys[stored_indices], 5)
    counts = rng.integers(
        np.array([2, 1, 5, 2**40])[shards], size=(5, len(stored_indices))
    )
    with closing(HashArrayWriter(folder, layout, tail)) as writer:
        ids = [
            writer.add(n, keys[stored_indices][shards == n], counts[:, shards == n])
            for n in (0, 2, 3)
        ]
    array = HashArray(folder, writer.name, layout, tail)
    found_indices, found_ids, rows = array.find(keys)
    assert np.array_equal(found_indices, stored_indices) and np.array_equal(
        rows.T, counts
    )
    assert np.array_equal(found_ids, np.concatenate(ids)) and len(
        set(found_ids)
    ) == len(stored_indices)
    assert not array.tails.flags.writeable and not array.rows.flags.writeable


def test_unpack_blocks_handles_mixed_integer_widths():
    narrow = np.arange(15, dtype=np.uint8).reshape(3, 5)
    wide = np.random.default_rng(2).integers(2**63, size=(3, 4), dtype=np.uint64)
    blocks = pa.chunked_array(
        [
            pack_blocks(narrow, np.array([0, 1, 5])),
            pack_blocks(wide, np.array([0, 3, 4])),
        ]
    )
    sizes = np.array([1, 4, 3, 1])
    assert np.array_equal(unpack_blocks(blocks, sizes, 3), np.hstack([narrow, wide]))
    assert np.array_equal(unpack_blocks(blocks[3:], sizes[3:], 3), wide[:, 3:])
    assert unpack_blocks(blocks[4:], sizes[4:], 3).shape == (3, 0)


def test_held_out_texts_have_higher_perplexity_than_training_texts(spark, data_dir):
    rows = language_model_scores(spark, str(data_dir / "sf0.01")).collect()
    train_rows, held_out_rows = (
        [row for row in rows if row.held_out == flag] for flag in (False, True)
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(
        row.n_known == row.n_tokens and row.score > row.base_score for row in train_rows
    )
    assert np.median([row.perplexity for row in held_out_rows]) > max(
        row.perplexity for row in train_rows
    )
