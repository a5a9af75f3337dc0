"""All questions, answers and documents in these tests are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from loadswing.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    build_benchmark_windows,
    find_contamination,
    count_leaked_items,
    remove_spans,
)
from loadswing.llm.queries import benchmark_contamination
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def find_words(text: str | None) -> list[re.Match]:
    lowered = (text or "").encode().lower().decode()
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_ngram_index(
    benchmark: list[tuple], ngram_size: int
) -> dict[tuple[str, ...], set[str]]:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = [match[0] for match in find_words(text)]
        for i in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            ngram_index[tuple(words[i : i + ngram_size])] |= (
                set() if item_id is None else {str(item_id)}
            )
    return ngram_index


def reference_search(text: str | None, ngram_index: dict) -> tuple:
    """Find contamination by looking up each n-gram of the text in the benchmark index."""
    word_matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in word_matches]
    for ngram_size in set(map(len, ngram_index)):
        for i in range(len(word_matches) - ngram_size + 1):
            if (ngram := tuple(words[i : i + ngram_size])) in ngram_index:
                hit_positions.update(range(i, i + ngram_size))
                item_ids |= ngram_index[ngram]
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(word_matches)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, word_matches[run[0]].start(), word_matches[run[-1]].end())
        for run in runs
    ]
    return (
        len(word_matches),
        len(hit_positions),
        spans,
        sorted(item_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [MAX_AUTOMATON_BYTES, 15_000], ids=["one", "several"]
)
def test_automaton_matches_reference_search(spark, automaton_bytes):
    rng = Random(1)

    def generate_random_text(length: int) -> str:
        words = rng.choices("a A b ab 7 É é 日本 🙂".split(), k=length)
        return "".join(
            word + rng.choice([" ", "_", ",\n", "\x00", " - "]) for word in words
        )

    benchmark = [(n % 25, generate_random_text(rng.randint(2, 10))) for n in range(40)]
    benchmark += [
        (90, None),
        (91, "?!"),
        (92, "One"),
        (None, "two words"),
        (93, EDGE_CASE_TEXTS[-1]),
    ]
    texts = [
        *(generate_random_text(rng.randint(1, 80)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        generate_random_text(3000),
    ]
    documents_df = make_documents(spark, texts)
    benchmark_df = with_conflicting_columns(
        make_df(spark, benchmark * 2, BENCHMARK_SCHEMA)
    )
    windows = build_benchmark_windows(benchmark_df, window_words=4)
    result_df = find_contamination(
        with_conflicting_columns(documents_df.union(documents_df)),
        windows,
        automaton_bytes,
    )

    ngram_index = reference_ngram_index(benchmark, 4)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted([*range(len(texts))] * 2)
    assert [row[-5:] for row in rows] == [
        reference_search(texts[row.doc_id], ngram_index) for row in rows
    ]
    assert {rows[0][name] for name in CONFLICTING_COLUMNS} == {"extra"}
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_question_and_answer_spans_from_original_text(spark):
    item = (5, "Où est la gare?", "To the left")
    benchmark_df = make_df(spark, [item], "item_id long, q string, a string")
    texts = [
        "Voilà: «  Où EST\nla gare »? To... the LEFT!",
        "Où est la",
        "gare to the",
        None,
    ]
    result_df = find_contamination(
        make_documents(spark, texts), build_benchmark_windows(benchmark_df, ["q", "a"])
    )
    cleaned_df = result_df.orderBy("doc_id").select(remove_spans())
    assert [row[0] for row in cleaned_df.collect()] == ["Voilà: «   »? !", *texts[1:]]
    assert count_leaked_items(result_df).collect() == [("5", 1)]


def test_sample_data_matches_reference_search(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = []
    ngram_index = reference_ngram_index(
        read_table(spark, sample_dir, "benchmark").collect(), 10
    )
    for row in read_table(spark, sample_dir, "documents").collect():
        word_count, hit_count, spans, item_ids, is_contaminated = reference_search(
            row.text, ngram_index
        )
        item_ids_hash = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                word_count,
                hit_count,
                len(item_ids),
                item_ids_hash,
                is_contaminated,
                spans,
            )
        )
    assert sorted(benchmark_contamination(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert {row[5] for row in expected} == {True, False}


def test_empty_tables(spark):
    empty_windows = build_benchmark_windows(make_df(spark, [], BENCHMARK_SCHEMA))
    result_df = find_contamination(make_documents(spark, ["two words"]), empty_windows)
    assert result_df.first()[-5:] == (2, 0, [], [], False)
    assert (
        find_contamination(make_df(spark, [], DOCUMENT_SCHEMA), empty_windows).count()
        == 0
    )
