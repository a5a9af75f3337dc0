"""A sentence classifier trained on document-level labels (multiple-instance learning).

A sentence's log-odds are a bias plus the weights of its words and their stems. A document is
positive unless all its sentences are negative (the noisy-OR of Maron and Lozano-Pérez, 1998).
Weights are non-negative, so adding benign text cannot mask a positive sentence. Sentences with zero
total weight contribute nothing, so length alone cannot make a document positive either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadswing.llm.text import (
    Spans,
    TextBatch,
    sizes_to_offsets,
    factorize_keys,
    owners,
    iter_slices,
    sum_by_group,
)

_STEM_BYTES = range(3, 9)
_NO_STEM = 0

_BIAS = -3.0
# Baseline hazard used in training to account for positive labels that no sentence explains.
_LEAK = 0.01
# Feature selection tests the hypothesis that this fraction of a feature's occurrences is
# discriminative. The log-likelihood ratio must reach _MIN_EVIDENCE nats.
_DISCRIMINATIVE_FRACTION = 0.8
_MIN_EVIDENCE = 7.0
_L1_PENALTY = 0.3
# Word dropout at each step forces every offending word to be predictive on its own.
_DROPOUT = 0.3
_INITIAL_WEIGHT = 1.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences of a text batch, split at line feeds and at whitespace after . ! or ?

    Sentence i contains words[word_bounds[i]:word_bounds[i + 1]]. Words are lowercased alphanumeric
    runs, stored as row indices into `features`. Each row holds a word's hash and its stem hashes.
    """

    bounds: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Sentences:
        texts = TextBatch.of(pc.utf8_lower(batch))
        sentences = find_sentence_spans(texts)
        words = texts.runs(texts.kinds() > 0)
        hashes = texts.hashes(words.starts, words.ends)
        vocab_ids, unique_idx = factorize_keys(hashes)
        hashes = hashes[unique_idx]
        starts = words.starts[unique_idx]
        ends = words.ends[unique_idx]
        stems = [
            ~texts.hashes(starts, np.minimum(starts + size, ends))
            * (starts + size < ends)
            for size in _STEM_BYTES
        ]
        word_bounds = np.append(0, np.searchsorted(words.starts, sentences.ends))
        return cls(
            sentences.bounds, word_bounds, vocab_ids, np.stack([hashes, *stems], axis=1)
        )


@dataclass(frozen=True)
class NoisyOrModel:
    """A fitted model: hashed `features` and their nonzero `weights`.

    Hazard is defined as -log P(negative), so a document's hazard is the sum over its sentences.
    """

    features: np.ndarray
    weights: np.ndarray

    def hazards(self, sentences: Sentences) -> np.ndarray:
        feature_idx = _lookup_feature_indices(self.features, sentences.features)
        word_scores = np.append(self.weights, 0)[feature_idx].sum(axis=1)
        return _compute_hazard(
            sum_by_group(word_scores[sentences.words], sentences.word_bounds)
        )


def find_sentence_spans(texts: TextBatch) -> Spans:
    follows_terminator = np.roll(texts.is_any_of(b".!?"), 1)
    return texts.split_after(
        (texts.data == 0x0A) | (follows_terminator & ~texts.in_word())
    )


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit_noisy_or(
    texts: pa.Array, labels: np.ndarray, sample_weight: np.ndarray
) -> NoisyOrModel:
    """Maximize the L1-penalized likelihood of the boolean `labels`, weighted by `sample_weight`.

    If either class is missing, return an empty model that always predicts negative.
    """
    if labels.all() or not labels.any():
        return NoisyOrModel(np.empty(0, np.uint64), np.empty(0))
    batches = [Sentences.of(texts[batch]) for batch in iter_slices(texts)]
    features = _select_features(batches, labels)
    word_idx, sentence_idx, feature_idx = _find_feature_occurrences(batches, features)
    doc_idx = owners(
        sizes_to_offsets(np.concatenate([np.diff(batch.bounds) for batch in batches]))
    )
    active_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    word_idx, doc_idx = (
        np.unique(word_idx, return_inverse=True)[1],
        doc_idx[active_sentences],
    )
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        keep_mask = (rng.random(word_idx.max(initial=0) + 1) >= _DROPOUT)[word_idx]
        scores = np.bincount(
            sentence_idx, weights[feature_idx] * keep_mask, len(active_sentences)
        )
        hazards = _LEAK + np.bincount(doc_idx, _compute_hazard(scores), len(labels))
        doc_grad = sample_weight * np.where(
            labels, -np.exp(-hazards) / hazard_to_probability(hazards), 1
        )
        sentence_grad = doc_grad[doc_idx] / (1 + np.exp(-_BIAS - scores))
        return _L1_PENALTY + np.bincount(
            feature_idx, sentence_grad[sentence_idx] * keep_mask, len(weights)
        )

    # Adam with linear learning rate decay, clipping the weights to keep them non-negative.
    weights = np.full(len(features), _INITIAL_WEIGHT)
    momentum = second_moment = np.zeros(len(features))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(weights)
        momentum = 0.9 * momentum + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        weights = (
            weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        ).clip(min=0)
    return NoisyOrModel(features[weights > 0], weights[weights > 0])


def _compute_hazard(scores: np.ndarray) -> np.ndarray:
    """Convert summed weights to sentence hazards, subtracting the bias-only baseline."""
    return np.logaddexp(0, _BIAS + scores) - np.logaddexp(0, _BIAS)


def _select_features(batches: list[Sentences], labels: np.ndarray) -> np.ndarray:
    """Select features overrepresented in positive documents, using a likelihood-ratio test.

    Under the null hypothesis, a word occurs in a document in proportion to the document's length.
    A discriminative word occurs mostly in positive documents, regardless of length. A rare word in
    a long positive document is therefore weak evidence.
    """
    lengths = np.concatenate(
        [np.diff(batch.word_bounds[batch.bounds]) for batch in batches]
    ).clip(min=1)
    lift = labels * lengths.sum() / (labels.sum() * lengths)
    doc_llr = np.log(1 - _DISCRIMINATIVE_FRACTION + _DISCRIMINATIVE_FRACTION * lift)
    partial_sums, doc_offset = [], 0
    for batch in batches:
        word_doc_idx = owners(batch.word_bounds[batch.bounds])
        vocab_size = len(batch.features)
        doc_idx, vocab_ids = np.divmod(
            pd.unique(word_doc_idx * vocab_size + batch.words), max(1, vocab_size)
        )
        word_llr = np.bincount(vocab_ids, doc_llr[doc_offset + doc_idx], vocab_size)
        feature_llr = pd.Series(
            np.repeat(word_llr, batch.features.shape[1]), batch.features.ravel()
        )
        partial_sums.append(feature_llr.groupby(level=0).sum())
        doc_offset += len(batch.bounds) - 1
    total_llr = (
        pd.concat(partial_sums).groupby(level=0).sum().drop(_NO_STEM, errors="ignore")
    )
    return total_llr.index[total_llr >= _MIN_EVIDENCE].to_numpy(np.uint64)


def _find_feature_occurrences(
    batches: list[Sentences], features: np.ndarray
) -> np.ndarray:
    """Return a (3, n) array of word, sentence and feature indices for occurrences of `features`."""
    occurrences = []
    word_offset = 0
    sentence_offset = 0
    for batch in batches:
        feature_idx = _lookup_feature_indices(features, batch.features)[batch.words]
        word_idx, column = np.nonzero(feature_idx >= 0)
        sentence_idx = owners(batch.word_bounds)[word_idx]
        occurrences.append(
            np.stack(
                [
                    word_offset + word_idx,
                    sentence_offset + sentence_idx,
                    feature_idx[word_idx, column],
                ]
            )
        )
        word_offset = word_offset + len(batch.words)
        sentence_offset = sentence_offset + batch.bounds[-1]
    return np.concatenate(occurrences, axis=1)


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return the index of each feature in `known_features`, or -1 if it is missing."""
    return (
        pd.Index(known_features).get_indexer(features.ravel()).reshape(features.shape)
    )
