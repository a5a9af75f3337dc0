from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from loadswing.llm import mixing
from loadswing.llm.queries import compute_mix_thresholds, source_mix
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    split_words,
)

SOURCE_SCHEMA = "source string, source_size long, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a10", "a2", "\uff5e", "🙂", None]
    sources_df = make_df(
        spark, [(name, 1, None) for name in reversed(names)], SOURCE_SCHEMA
    )
    weights = dict(
        mixing.assign_weights_round_robin(sources_df, (5, 2, 1))
        .drop("source_size")
        .collect()
    )
    assert [weights[name] for name in names] == [5, 2, 1, 5, 2, 1, 5]


def test_redistributes_budget_that_exceeds_source_capacity(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 70, 2.0),
        ("c", 200, 1.0),
        ("empty", 0, 5.0),
        (None, 20, None),
    ]
    targets_df = mixing.allocate_budgets(
        make_df(spark, rows, SOURCE_SCHEMA), [0.08, 1.5, 9], max_copies=2
    )
    expected = {
        0.08: (15, 6, 3, 0, 0),
        1.5: (20, 140, 290, 0, 0),
        9.0: (20, 140, 400, 0, 0),
    }
    assert_same_rows(
        targets_df.select("source", "budget", "target"),
        [
            (row[0], budget, float(target))
            for budget, allocations in expected.items()
            for row, target in zip(rows, allocations)
        ],
    )


def test_thresholds_match_full_sort_and_produce_nested_samples(session):
    rng, budgets = Random(1), [0.3, 0.9, 1.5]
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(60) for _ in range(600))]
    measured_df = mixing.measure_documents(
        make_documents(session, texts, ["hot", "hot", None, "a", "b"])
    )
    sources_df = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(measured_df), (5, 2, 1)
    )
    thresholds = mixing.find_thresholds(
        measured_df, mixing.allocate_budgets(sources_df, budgets, 2), buckets=16
    )

    previous_copies = Counter()
    for budget in budgets:
        cumulative_sizes, copies = Counter(), Counter()
        for row in (
            mixing.count_copies(measured_df, thresholds, budget)
            .orderBy("draw")
            .collect()
        ):
            full_passes, remainder = divmod(row.target, row.source_size)
            assert row.size == len(split_words(texts[row.doc_id]))
            is_within_threshold = (
                cumulative_sizes[row.source] + row.size / 2 <= remainder
            )
            assert not row.size or row.copies == full_passes + is_within_threshold
            cumulative_sizes[row.source] += row.size
            copies[row.doc_id] = row.copies
        assert previous_copies < copies
        previous_copies = copies


def test_mixture_repeats_complete_rows_by_planned_copy_count(spark):
    base_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(f"text {n}" for n in range(90))], ["a", "b", None]
    )
    null_id_df = base_df.filter("doc_id = 20").withColumn("doc_id", F.lit(None))
    documents_df = with_conflicting_columns(
        base_df.union(base_df.filter("doc_id < 15")).union(null_id_df)
    )
    measured_df = mixing.measure_documents(documents_df)
    thresholds = compute_mix_thresholds(measured_df)
    copy_counts_df = (
        mixing.count_copies(measured_df, thresholds, 1.5)
        .groupBy("doc_id")
        .sum("copies")
    )
    mixture_df = mixing.sample_mixture(documents_df.repartition(3), thresholds, 1.5)
    rows = mixture_df.collect()
    assert mixture_df.columns == documents_df.columns and set(rows) <= set(
        documents_df.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        dict(copy_counts_df.collect())
    )


def test_duplicate_rows_are_sampled_individually_to_meet_target(spark):
    row = (7, "five words in each row", None, None, None)
    documents_df = make_df(
        spark, [row] * 1000 + [(8, "two more", None, None, None)], DOCUMENT_SCHEMA
    )
    measured_df = mixing.measure_documents(documents_df)
    mixture_df = mixing.sample_mixture(
        documents_df, compute_mix_thresholds(measured_df), 1.5
    )
    assert (
        abs(
            sum(len(split_words(row.text)) for row in mixture_df.collect()) - 1.5 * 5002
        )
        <= 2.5
    )


def test_each_source_in_sample_data_is_within_tolerance_of_target(spark, data_dir):
    mixture_df = source_mix(spark, str(data_dir / "sf0.01"))
    by_source = mixture_df.groupBy("source", "source_size", "target")
    totals = by_source.agg(F.sum("taken"), F.max("size")).collect()
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for *_, target, sampled_size, max_doc_size in totals
    )
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row[1] for row in totals)
    )
    assert mixture_df.filter("taken > 2 * size").isEmpty()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    documents_df = make_documents(spark, texts)
    thresholds = compute_mix_thresholds(mixing.measure_documents(documents_df))
    assert mixing.sample_mixture(documents_df, thresholds, 1.5).count() == 0
