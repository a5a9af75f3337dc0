from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from loadswing.llm import quality
from loadswing.llm.queries import quality_verdicts
from loadswing.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

CLEAN_TEXT = generate_text(Random(1), 200)
# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": "just nine words are not quite enough for this",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": " ".join(f"{word}###" for word in CLEAN_TEXT.split()),
    "repeated_lines": "".join(f"menu\nhome\n{n} was{n}\n" for n in range(30)),
    "few_lettered_words": " ".join(map(str, range(100, 200))),
    "mostly_capitals": CLEAN_TEXT.upper().replace("A", "Ä"),
    "one_word_dominates": " buy ".join(CLEAN_TEXT.split()),
    "tiny_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
}


def by_hand(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    return (
        len(words),
        len(chars),
        sum(map(chars.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
        len(lines),
        sum(map(str.isalpha, chars)),
        sum(map(str.isupper, chars)),
        sum(map(str.isdecimal, chars)),
        sum(any(map(str.isalpha, word)) for word in words),
        max(Counter(words).values(), default=0),
    )


def test_metrics_match_reference_counts(spark):
    rng = Random(2)
    noise = [
        "".join(rng.choices("ab É#\n\n \t7", k=rng.randrange(300))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *noise,
        CLEAN_TEXT,
        CLEAN_TEXT,
        generate_text(rng, 300_000, 30),
        "end",
    ]
    report = quality.build_quality_report(
        with_conflicting_columns(make_documents(spark, texts)).coalesce(2)
    )
    assert {row[0]: row[1:-1] for row in report.collect()} == dict(
        enumerate(map(by_hand, texts))
    )


def test_sample_verdicts_match_base_rules(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    verdicts = quality_verdicts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in verdicts) == sorted(texts)
    for row in verdicts:
        assert row[1:6] == by_hand(texts[row.doc_id])[:5]
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    assert {(row.base_failed, row.kept) for row in verdicts} == {(0, 1), (0, 0), (1, 0)}


def test_each_violation_sets_its_failure_bit_and_clean_text_passes(spark):
    report = quality.build_quality_report(
        make_documents(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])
    )
    *low_quality_rows, clean_row = (
        quality.apply_policy(report).orderBy("doc_id").collect()
    )
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.RULES}
    assert all(
        row.failures & rule_masks[name] and not row.kept
        for name, row in zip(LOW_QUALITY_TEXTS, low_quality_rows)
    )
    assert (clean_row.failures, clean_row.kept, clean_row.policy) == (
        0,
        True,
        "standard/1",
    )


def test_base_policy_allows_at_most_20_percent_repeated_words(spark):
    texts = [
        "a b c d e " + " ".join(f"w{n}" for n in range(n_unique)) + " a b c d e"
        for n_unique in (40, 39)
    ]
    verdicts = quality.apply_policy(
        quality.build_quality_report(make_documents(spark, texts)), quality.BASE_POLICY
    )
    assert [row.kept for row in verdicts.orderBy("doc_id").collect()] == [True, False]


def test_ablations_match_policy_with_each_rule_removed(spark):
    report = quality.build_quality_report(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]
        )
    )
    rows = report.collect()
    policy = quality.STRICT_POLICY
    for rule, actual in zip(
        policy.rules, quality.compute_rule_ablations(report, policy).collect()
    ):
        failed = [row for row in rows if row.failures >> rule.bit & 1]
        recovered = [
            row for row in failed if not row.failures & policy.mask & ~(1 << rule.bit)
        ]
        sizes = [
            (len(subset), sum(row.n_words for row in subset))
            for subset in (failed, recovered)
        ]
        assert tuple(actual) == (rule.name, *sizes[0], *sizes[1])


def test_filter_preserves_full_rows_and_computes_metrics_once(spark):
    documents = with_conflicting_columns(
        make_documents(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), None])
    )
    filtered_df = quality.drop_low_quality(documents.union(documents).coalesce(1))
    assert filtered_df.collect() == documents.filter("doc_id = 0").collect() * 2
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_accepts_empty_table_and_rejects_duplicate_rule_bits(spark):
    report = quality.build_quality_report(make_documents(spark, []))
    assert {row[1:] for row in quality.compute_rule_ablations(report).collect()} == {
        (0, 0, 0, 0)
    }
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_quality_report(make_documents(spark, []), quality.RULES * 2)
