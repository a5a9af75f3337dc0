from __future__ import annotations

import re
from functools import cache
from math import exp
from random import Random

import pyarrow as pa
import pytest

from loadswing.llm.noisy_or import NoisyOrModel, Sentences
from loadswing.llm.queries import toxicity_scores
from loadswing.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults. The last three share a stem.
INSULTS = ["blarg", "snork", "grumpfa", "grumpfen", "grumpfig"]


@pytest.fixture(scope="module")
def training(spark):
    rng, texts = Random(1), []
    for n in range(600):
        words = generate_text(rng, rng.randint(20, 300)).split(" ")
        for _ in range(rng.randint(1, 3) * (n % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(n, int(n % 6 == 0)) for n in range(600 + len(EDGE_CASE_TEXTS))]
    documents = with_conflicting_columns(make_documents(spark, texts + EDGE_CASE_TEXTS))
    return documents.union(documents), make_df(
        spark, [*labels * 2, (1, None), (None, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_offending_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "İé tane 🙂. Lomu BLARG sa! Kedi po?\nVu grumpfest ri"
    row = score_toxicity(
        make_documents(spark, ["Ta ne.", text]).coalesce(1), model
    ).collect()[1]
    assert [span.sentence for span in row.offending] == [
        "Lomu BLARG sa!",
        "Vu grumpfest ri",
    ]
    assert all(text[span.start : span.end] == span.sentence for span in row.offending)
    first_score, second_score = (span.score for span in row.offending)
    assert row.score == pytest.approx(1 - (1 - first_score) * (1 - second_score))


def reference_score(text: str | None, model: NoisyOrModel) -> float:
    """Compute the noisy-OR score word by word, as 1 - prod(P(sentence is non-toxic))."""
    weights = dict(zip(model.features.tolist(), model.weights))

    @cache
    def get_word_weight(word: str) -> float:
        (features,) = Sentences.of(pa.array([word])).features.tolist()
        return sum(weights.get(feature, 0) for feature in features)

    non_toxic_prob = 1.0
    for sentence in re.split(r"\n|(?<=[.!?])[ \t-\r]", (text or "").lower()):
        weight_sum = sum(map(get_word_weight, re.findall(r"[^\W_]+", sentence)))
        non_toxic_prob *= (1 + exp(-3)) / (1 + exp(weight_sum - 3))
    return 1 - non_toxic_prob


def test_scores_match_reference_scorer(spark, model):
    rng = Random(3)
    parts = [
        *INSULTS,
        "Grumpf",
        "BLARGS",
        "ta",
        "né",
        "7",
        " ",
        " ",
        ". ",
        "!",
        "?\t",
        "\n",
        "-",
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=n)) for n in range(80))]
    # Scale down the fitted weights, or nearly all scores would saturate at 1 and mask errors.
    scaled_model = NoisyOrModel(model.features, model.weights / 8)
    scores = [
        row.score
        for row in score_toxicity(make_documents(spark, texts), scaled_model).collect()
    ]
    assert scores == pytest.approx(
        [reference_score(text, scaled_model) for text in texts]
    )
    assert sum(0.05 < score < 0.95 for score in scores) > 40


def test_long_text_is_kept_when_clean_and_dropped_when_last_sentence_is_toxic(
    spark, model
):
    long_text = generate_text(Random(2), 200_000)
    documents = with_conflicting_columns(
        make_documents(spark, [f"{long_text} snork", long_text, *EDGE_CASE_TEXTS])
    )
    assert drop_toxic(documents, model).collect() == documents.collect()[1:]
    assert {row.score for row in score_toxicity(documents, model).collect()[2:]} == {
        0.0
    }


def test_training_on_bounded_sample_is_independent_of_partitioning(spark, training):
    documents, labels = training
    model_a, model_b = (
        train_toxicity_model(documents.repartition(n), labels, 150_000) for n in (1, 5)
    )
    assert model_a.weights.tolist() == model_b.weights.tolist()
    assert drop_toxic(make_documents(spark, [*INSULTS, "ta ne"]), model_a).count() == 1


@pytest.mark.parametrize(
    "texts, toxic", [([], []), (["a", "b"], [0, 0]), (["a"], [1]), (["!", "?"], [0, 1])]
)
def test_degenerate_training_data_yields_zero_scores(spark, texts, toxic):
    documents = make_documents(spark, texts)
    model = train_toxicity_model(
        documents, make_df(spark, enumerate(toxic), LABEL_SCHEMA)
    )
    assert [row.score for row in score_toxicity(documents, model).collect()] == [
        0.0
    ] * len(texts)


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").select("predicted", "toxic").collect()
    true_positives = rows.count((1, 1))
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
