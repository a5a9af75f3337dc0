"""Evaluate quality rules into a report of per-document metrics and failure bitmasks.

Scanning the text is the expensive step, so it runs once. A policy is then a bitmask over the stored
report, and the impact of any rule or policy is an aggregation over the distinct failure bitmasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.llm.frames import filter_single_eval
from loadswing.llm.text import (
    CAPITAL,
    DIGIT,
    LETTER,
    Spans,
    TextBatch,
    hash_columns,
    owners,
    apply_text_kernel,
    reduce_by_group,
    sum_by_group,
    windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among `SYMBOLS`",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_letters": "letters and combining marks, in any script",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
    "n_lettered_words": "words with a letter",
    "n_top_word": "occurrences of the most frequent word",
}


@dataclass(frozen=True)
class QualityRule:
    """A predicate on a `MEASUREMENTS` struct. Never change `bit`: stored reports depend on it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    QualityRule(0, "too_few_words", lambda metrics: metrics.n_words < 10),
    QualityRule(
        1,
        "repeated_passages",
        lambda metrics: 100 * metrics.n_repeat_words > 20 * metrics.n_words,
    ),
    QualityRule(
        2,
        "many_symbols",
        lambda metrics: 100 * metrics.n_symbols > 20 * metrics.n_words,
    ),
    QualityRule(
        3,
        "repeated_lines",
        lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    ),
    QualityRule(
        4,
        "few_lettered_words",
        lambda metrics: 100 * metrics.n_lettered_words < 50 * metrics.n_words,
    ),
    QualityRule(
        5,
        "mostly_capitals",
        lambda metrics: 100 * metrics.n_capitals > 50 * metrics.n_letters,
    ),
    QualityRule(
        6,
        "one_word_dominates",
        lambda metrics: 100 * metrics.n_top_word > 40 * metrics.n_words,
    ),
    QualityRule(
        7, "tiny_words", lambda metrics: metrics.word_chars < 2 * metrics.n_words
    ),
    QualityRule(8, "short", lambda metrics: metrics.n_words < 50),
    QualityRule(
        9, "long_words", lambda metrics: metrics.word_chars > 10 * metrics.n_words
    ),
    QualityRule(
        10,
        "many_digits",
        lambda metrics: 100 * metrics.n_digits > 15 * metrics.word_chars,
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Add a new version instead of editing an existing policy."""

    name: str
    version: int
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def rejects(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("base", 1, RULES[:2])
STANDARD_POLICY = QualityPolicy("standard", 1, RULES[:8])
STRICT_POLICY = QualityPolicy("strict", 1, RULES[:11])


def build_quality_report(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` of `text` and a `failures` bitmask for each input row.

    Null or empty text scores 0 on every metric, so it fails `too_few_words`. Duplicate rows are
    preserved, and empty input gives an empty report. No shuffle is required.
    """
    with_metrics = documents.select(
        "doc_id", _quality_metrics_column().alias("measured")
    )
    failures = _build_failure_bitmask(F.col("measured"), rules)
    return with_metrics.select("doc_id", "measured.*", failures.alias("failures"))


def apply_policy(
    report: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a `kept` flag and a `policy` column with the applied policy's name and version."""
    return report.withColumns(
        {
            "kept": ~policy.rejects(F.col("failures")),
            "policy": F.lit(f"{policy.name}/{policy.version}"),
        }
    )


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged, for jobs that do not need the report."""
    # Bind the metrics to a lambda variable so they are evaluated once for all rules.
    failures = F.transform(
        F.array(_quality_metrics_column()),
        lambda metrics: _build_failure_bitmask(metrics, policy.rules),
    )
    return filter_single_eval(documents, ~policy.rejects(failures[0]))


def compute_rule_ablations(
    report: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute how much data each rule in `policy` rejects, without rescanning the text.

    For each `rule`, count the documents and words that fail it, and those that fail no other rule
    in the policy and would be recovered by removing it. An empty report gives zero counts.
    """
    bitmask_counts = report.groupBy(
        F.col("failures").bitwiseAND(policy.mask).alias("failures")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))

    def build_rule_stats(rule: QualityRule) -> Column:
        failures = F.col("failures")
        rule_mask = 1 << rule.bit
        conditions = {
            "failed": failures.bitwiseAND(rule_mask) != 0,
            "regained": failures == rule_mask,
        }
        totals = [
            F.zeroifnull(F.sum(F.when(condition, F.col(unit)))).alias(
                f"{outcome}_{unit}"
            )
            for outcome, condition in conditions.items()
            for unit in ("documents", "words")
        ]
        return F.struct(F.lit(rule.name).alias("rule"), *totals)

    rule_stats = bitmask_counts.agg(
        F.array(*map(build_rule_stats, policy.rules)).alias("rules")
    )
    return rule_stats.select(F.inline("rules"))


def _build_failure_bitmask(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    bits = (F.shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in rules)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def _quality_metrics_column() -> Column:
    return apply_text_kernel(
        _compute_quality_metrics,
        "text",
        ", ".join(f"{name} long" for name in MEASUREMENTS),
    )


def _compute_quality_metrics(batch: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBatch.of(batch)
    words = texts.words()
    is_char_start = texts.opens_character()
    char_classes = texts.kinds() * is_char_start
    is_letter = (char_classes & LETTER) > 0
    # Include the document index in the hash so words and lines only match within a document.
    word_hashes = hash_columns(
        [texts.hashes(words.starts, words.ends), owners(words.bounds)]
    )
    word_ids = pd.factorize(word_hashes)[0]
    lines = texts.lines()
    line_hashes = hash_columns(
        [texts.hashes(lines.starts, lines.ends), owners(lines.bounds)]
    )
    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.count(texts.in_word() & is_char_start),
        "n_symbols": texts.count(texts.is_any_of(SYMBOLS)),
        "n_dup_lines": sum_by_group(
            has_word & pd.Index(line_hashes).duplicated(), lines.bounds
        ),
        "n_repeat_words": sum_by_group(
            _repeated_ngram_mask(word_hashes, words), words.bounds
        ),
        "n_lines": sum_by_group(has_word, lines.bounds),
        "n_letters": texts.count(is_letter),
        "n_capitals": texts.count((char_classes & CAPITAL) > 0),
        "n_digits": texts.count((char_classes & DIGIT) > 0),
        "n_lettered_words": sum_by_group(
            np.logical_or.reduceat(is_letter, words.starts), words.bounds
        ),
        "n_top_word": reduce_by_group(
            np.maximum, np.bincount(word_ids)[word_ids], words.bounds
        ),
    }


def _repeated_ngram_mask(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    starts, columns = windows(word_hashes, words.bounds, REPEAT_WINDOW_WORDS)
    repeated_starts = starts[pd.Index(hash_columns(columns)).duplicated(keep=False)]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
