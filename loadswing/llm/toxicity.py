"""Sentence-level toxicity detection, trained on document labels by multiple-instance learning.

The `noisy_or` model is fitted on a byte-limited sample of the labelled documents. Scoring reads
each text in full, needs no shuffle and uses only the text column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import uniform_hash
from loadswing.llm.frames import expand_struct, filter_single_eval
from loadswing.llm.noisy_or import (
    NoisyOrModel,
    Sentences,
    hazard_to_probability,
    fit_noisy_or,
    find_sentence_spans,
)
from loadswing.llm.text import (
    TextBatch,
    sizes_to_offsets,
    owners,
    apply_text_kernel,
    readable,
    sum_by_group,
)
from loadswing.operators.joins import lookup
from loadswing.sources.files import checkpoint

SAMPLE_BYTES = 24 * 2**20

_SAMPLING_BUCKETS = 1024
_ROW_BYTES = 64
_SCORES_SCHEMA = (
    "score double, "
    "offending array<struct<start: long, end: long, score: double, sentence: string>>"
)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> NoisyOrModel:
    """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Full texts are sampled by hash, up to half of `sample_bytes` per class, and then reweighted to
    the original class proportions. Texts are deduplicated within each class, and a document with
    both labels counts as toxic. If either class has no examples, the model scores everything 0.
    """
    label = F.col("toxic").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    labelled_df = lookup(
        texts.where(F.col("text") != ""), checkpoint(valid_labels), ["doc_id"], "inner"
    )
    size = (F.octet_length("text") + _ROW_BYTES).cast("long").alias("size")
    examples = labelled_df.groupBy("toxic", "digest", size).agg(
        F.min("doc_id").alias("doc_id")
    )
    # Buckets are finer at low sampling rates, so the byte limit is met closely at any corpus size.
    bucket = F.floor(-_SAMPLING_BUCKETS * F.log(1 - uniform_hash("digest")))
    eligible_df = examples.where(2 * F.col("size") <= sample_bytes)
    examples = checkpoint(eligible_df.withColumn("step", bucket))

    bucket_stats = examples.groupBy("toxic", "step").agg(
        F.sum("size").alias("bytes"), F.count("*")
    )
    bucket_stats = (
        bucket_stats.toDF("toxic", "step", "bytes", "texts").toArrow().to_pandas()
    )
    bucket_stats = bucket_stats.sort_values("step", ascending=False)
    over_limit = bucket_stats[
        2 * bucket_stats.groupby("toxic").bytes.cumsum() > sample_bytes
    ]
    cutoffs = over_limit.groupby("toxic").step.max().to_dict()
    is_sampled = F.col("step") > F.when(
        F.col("toxic"), cutoffs.get(True, -1)
    ).otherwise(cutoffs.get(False, -1))
    sampled_keys = examples.where(is_sampled).select("doc_id", "digest", "toxic")
    sample = lookup(texts, sampled_keys, ["doc_id", "digest"], "inner")
    sample = sample.withColumn("text", readable("text")).distinct().toArrow()
    sample = sample.sort_by([("digest", "ascending"), ("toxic", "ascending")])

    is_toxic = sample["toxic"].to_numpy().astype(bool)
    class_counts = np.bincount(
        bucket_stats.toxic.to_numpy(int), bucket_stats.texts.to_numpy(float), 2
    )
    sample_weights = (class_counts / np.bincount(is_toxic, minlength=2).clip(min=1))[
        is_toxic.astype(int)
    ]
    sample_weights /= sample_weights.min(initial=np.inf)
    return fit_noisy_or(sample["text"].combine_chunks(), is_toxic, sample_weights)


def score_toxicity(
    documents: DataFrame, model: NoisyOrModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and its `offending` sentences.

    Offending sentences score at least `threshold` and have `start` and `end` offsets in code
    points. Text that is null or has no letters or digits scores 0. Duplicate rows are preserved.
    """
    return expand_struct(documents, _toxicity_scores_column(model, threshold))


def drop_toxic(
    documents: DataFrame, model: NoisyOrModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return filter_single_eval(
        documents, _toxicity_scores_column(model, threshold)["score"] < threshold
    )


def _toxicity_scores_column(model: NoisyOrModel, threshold: float) -> Column:
    def score_batch(batch: pa.Array) -> dict[str, object]:
        sentences = Sentences.of(batch)
        hazards = model.hazards(sentences)
        return {
            "score": hazard_to_probability(sum_by_group(hazards, sentences.bounds)),
            "offending": _extract_offending_sentences(
                TextBatch.of(batch), hazard_to_probability(hazards), threshold
            ),
        }

    return apply_text_kernel(score_batch, "text", _SCORES_SCHEMA)


def _extract_offending_sentences(
    texts: TextBatch, scores: np.ndarray, threshold: float
) -> list[list[tuple]]:
    spans = find_sentence_spans(texts)
    char_offsets = sizes_to_offsets(
        np.add.reduceat(texts.opens_character(), spans.starts, dtype=np.int64)
    )
    text_ids = owners(spans.bounds)
    offending = [[] for _ in texts.bounds[1:]]
    for i in np.flatnonzero(scores >= threshold):
        sentence = texts.data[spans.starts[i] : spans.ends[i] - 1].tobytes().decode()
        start = char_offsets[i] - char_offsets[spans.bounds[text_ids[i]]]
        offending[text_ids[i]].append(
            (start, start + len(sentence), scores[i], sentence)
        )
    return offending
