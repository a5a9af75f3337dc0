"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

A text is tokenized into ASCII-lowercased words followed by an end token. The model is a set of
sorted hash arrays. Every worker memory-maps them, so processes on the same machine share one copy
in the page cache and scoring needs no shuffle. See `ngram_counts` for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.llm.frames import expand_struct
from loadswing.llm.hash_arrays import (
    HashArray,
    ShardLayout,
    group_by_file,
    distribute_to_executors,
)
from loadswing.llm.shipping import broadcast_with_code
from loadswing.llm.text import (
    TextBatch,
    factorize_keys,
    hash_columns,
    owners,
    apply_text_kernel,
    sum_by_group,
)
from loadswing.sources.files import read_json

# Use larger slices than usual so that each contains many keys per model file.
SLICE_BYTES = 6 * 2**20
MANIFEST_FILE = "model.json"
# Linux allows about 65,000 memory maps per process. At this cap, a new map evicts the latest one.
MOST_MAPPINGS = 50_000

# The start and end tokens use the hashes of a space and a line feed, which can never be words.
START, END = hash_columns([np.array([0x20, 0x0A])])
UNKNOWN_ID = 0


@dataclass
class NgramLevel:
    """The files for one n-gram order, and its discounts for counts of 1, 2 and 3+.

    Every n-gram has five counts: its own, the total count of its extensions, and the number of
    extensions with a count of 1, 2 and 3+. `totals` holds the last four for the whole level.
    """

    folder: str
    files: list[str | None]
    discounts: list[float]
    totals: list[int]


@dataclass
class NgramModel:
    """An n-gram model. Level 0 holds the vocabulary with raw counts, and level n the n-grams.

    `train_tokens` and `distinct_tokens` include the end token.
    """

    layout: ShardLayout
    levels: list[NgramLevel | None]
    train_tokens: int = 0
    distinct_tokens: int = 0
    _mapped: dict[tuple[int, int], HashArray] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model that `train_ngram_model` saved to `folder`."""
        manifest = read_json(spark, f"{folder}/{MANIFEST_FILE}")
        if manifest is None:
            raise ValueError(f"{folder} holds no finished model")
        levels = [NgramLevel(**level) for level in manifest.pop("levels")]
        for level in levels:
            distribute_to_executors(spark, level.folder)
        return cls(ShardLayout(**manifest.pop("layout")), levels, **manifest)

    def identify(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token's id (its 1-based vocabulary index) and count."""
        ids = np.full(len(hashes), UNKNOWN_ID, np.uint64)
        counts = np.zeros(len(hashes))
        for indices, matched_ids, rows in self._find(0, hash_columns([hashes])):
            ids[indices], counts[indices] = matched_ids, rows[:, 0]
        return ids, counts

    def weights(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Return three rows: each n-gram's discounted count, context total and backoff mass."""
        discounted_counts, total, backoff_mass = weights = np.zeros((3, len(keys)))
        discounts = np.append(0, self.levels[length].discounts)
        for indices, _, rows in self._find(length, keys):
            discounted_counts[indices] = rows[:, 0] - discounts[rows[:, 0].clip(0, 3)]
            if length + 1 < len(self.levels):
                total[indices] = rows[:, 1]
                backoff_mass[indices] = rows[:, 2:] @ self.levels[length + 1].discounts
        return weights

    def _find(self, length: int, keys: np.ndarray) -> Iterator[tuple]:
        level = self.levels[length]
        for file_index, indices in group_by_file(keys, self.layout):
            if not level.files[file_index]:
                continue
            if (length, file_index) not in self._mapped:
                if len(self._mapped) >= MOST_MAPPINGS:
                    self._mapped.popitem()
                self._mapped[length, file_index] = HashArray(
                    level.folder,
                    level.files[file_index],
                    self.layout,
                    get_tail_dtype(length),
                )
            matches, ids, rows = self._mapped[length, file_index].find(keys[indices])
            yield indices[matches], ids, rows


def get_tail_dtype(length: int) -> type:
    """Return the key tail dtype. The vocabulary compares full keys so no two words share an id."""
    return np.uint32 if length else np.uint64


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for every `text`.

    `score` is the log10 probability of the text under the model, with all out-of-vocabulary words
    mapped to one token. `base_score` is the same under a unigram baseline with add-one smoothing.
    A null or empty text is scored as just the end token. Duplicate rows are preserved. An untrained
    model has an empty vocabulary and gives scores of 0.
    """
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    return_schema = "n_tokens long, n_known long, base_score double, score double"
    scores = apply_text_kernel(
        lambda batch: _score(broadcast_model.value, batch),
        "text",
        return_schema,
        SLICE_BYTES,
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return expand_struct(documents, scores).withColumn("perplexity", perplexity)


def tokenize_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's bounds.

    Each text is wrapped in start and end tokens.
    """
    texts = TextBatch.of(pc.ascii_lower(batch))
    words = texts.words()
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    hashes = np.full(bounds[-1], END)
    hashes[bounds[:-1]] = START
    word_positions = np.arange(len(words.starts)) + 2 * owners(words.bounds) + 1
    hashes[word_positions] = texts.hashes(words.starts, words.ends)
    tokens, unique_indices = factorize_keys(hashes)
    return hashes[unique_indices], tokens, bounds


def _score(model: NgramModel, batch: pa.Array) -> dict[str, np.ndarray]:
    hashes, tokens, bounds = tokenize_batch(batch)
    ids, counts = model.identify(hashes)
    vocab_size = model.distinct_tokens + 1
    keys = hash_columns([ids])
    unigrams = model.levels[1]
    weights = model.weights(1, keys)
    backoff_mass = np.dot(unigrams.discounts, unigrams.totals[1:])
    probs = _interpolate(
        weights[0], np.full(len(ids), unigrams.totals[0]), backoff_mass, 1 / vocab_size
    )

    # Column i of `weights` is for the n-gram starting at token i. N-grams that span two texts are
    # never in the model, so a text's first tokens automatically back off to shorter contexts.
    ids, probs, weights = ids[tokens], probs[tokens], weights.take(tokens, axis=1)
    for length in range(2, min(len(model.levels), len(ids) + 1)):
        num_ngrams = len(ids) - length + 1
        _, total, backoff_mass = weights[:, :num_ngrams]
        weights = model.weights(
            length,
            hash_columns([ids[offset:][:num_ngrams] for offset in range(length)]),
        )
        probs[-num_ngrams:] = _interpolate(
            weights[0], total, backoff_mass, probs[-num_ngrams:]
        )

    def sum_excluding_start(values: np.ndarray) -> np.ndarray:
        values[bounds[:-1]] = 0
        return sum_by_group(values, bounds)

    baseline_log_probs = np.log10((counts + 1) / (model.train_tokens + vocab_size))
    return {
        "n_tokens": np.diff(bounds) - 1,
        "n_known": sum_excluding_start((counts > 0)[tokens]),
        "base_score": sum_excluding_start(baseline_log_probs[tokens]),
        "score": sum_excluding_start(np.log10(probs)),
    }


def _interpolate(
    discounted_counts: np.ndarray,
    total: np.ndarray,
    backoff_mass: np.ndarray,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate with the lower-order probabilities, backing off fully for unseen contexts."""
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_order_probs) / total.clip(min=1),
        lower_order_probs,
    )
