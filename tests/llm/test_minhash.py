from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from loadswing.llm.graph import LINK_SCHEMA, connected_components
from loadswing.llm.minhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicates,
)
from loadswing.llm.queries import text_duplicates
from loadswing.llm.shingles import SYMBOL_BITS, SimilarityRule
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_deduplicate(
    texts: dict[int, str | None], rule: SimilarityRule
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        starts = range(max(1, len(words) - rule.shingle_words + 1)) if words else ()
        return {tuple(words[start : start + rule.shingle_words]) for start in starts}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap and 100 * overlap >= rule.percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {
        n: build_shingles(split_words(text, lower=True)) for n, text in texts.items()
    }
    component_ids = reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def generate_near_duplicates() -> list[str | None]:
    rng = Random(1)
    base = generate_text(rng, 150)
    omitted_base = generate_text(rng, 200)
    boilerplate = generate_text(rng, 40)
    chain = [generate_text(rng, 200)]
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 3))
    boundary_words = [f"w{n}" for n in range(102)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base, base.upper()] * 40,
        *(
            mutate_text(rng, text, rng.randint(1, 9))
            for text in [base, omitted_base] * 50
        ),
        *(f"{boilerplate} {generate_text(rng, rng.randint(1, 14))}" for _ in range(60)),
        *chain,
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:87], boundary_words[16:])
        ),
        *(generate_text(rng, rng.randrange(100)) for _ in range(60)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "session_name, rule, sizes",
    [
        ("spark", SimilarityRule(3, 85), {}),
        ("spark", SimilarityRule(5, 80), {"bucket_rows": 8, "block_shingles": 50_000}),
        (
            "strained",
            SimilarityRule(3, 85),
            {"bucket_rows": 2, "block_shingles": 20_000},
        ),
    ],
    ids=["whole", "crowded", "tiled"],
)
def test_components_match_brute_force(request, session_name, rule, sizes):
    texts = generate_near_duplicates()
    documents_df = with_conflicting_columns(
        make_documents(request.getfixturevalue(session_name), texts)
    )
    result_df = find_near_duplicates(documents_df, rule, **sizes)
    assert sorted(result_df.collect()) == reference_deduplicate(
        dict(enumerate(texts)), rule
    )


def test_sample_data_matches_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = text_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == reference_deduplicate(texts, SimilarityRule(3, 85))


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, chunk_errors):
    rng = Random(2)
    rule = SimilarityRule(chunk_errors=chunk_errors)
    rows = []
    for pair_index in range(100):
        signature = [
            rng.getrandbits(SYMBOL_BITS * rule.chunk_symbols)
            for _ in range(rule.chunks)
        ]
        symbol_positions = [
            rng.sample(range(rule.chunk_symbols), rule.chunk_symbols) for _ in signature
        ]
        mutated = list(signature)
        # Mismatches spread evenly across chunks are the worst case.
        for mismatch_index in range(rule.radius + pair_index % 2):
            chunk = (mismatch_index + pair_index) % rule.chunks
            mutated[chunk] ^= (
                rng.randint(1, 4095) << SYMBOL_BITS * symbol_positions[chunk].pop()
            )
        rows += [(2 * pair_index, signature), (2 * pair_index + 1, mutated)]
    links_df = find_hamming_links(
        make_df(spark, rows, "node long, signature array<long>"), rule
    )
    assert set(links_df.collect()) == {(node + 1, node) for node in range(0, 200, 4)}


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session, rng = spark.newSession(), Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = rng.sample(range(-5000, 5000), 900)
    links = [
        *zip(nodes[:400], nodes[1:401]),
        *((nodes[-1], node) for node in nodes[401:-1]),
    ]
    result_df = connected_components(
        make_df(session, rng.sample(links, len(links)), LINK_SCHEMA)
    )
    assert sorted(result_df.collect()) == sorted(
        reference_connected_components(nodes, links).items()
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rng = Random(4)
    text = generate_text(rng, 200)
    base_df = make_documents(
        spark, [text, mutate_text(rng, text, 1), text, generate_text(rng, 50), None, ""]
    )
    null_id_df = base_df.filter("doc_id = 0").withColumn("doc_id", F.lit(None))
    documents_df = with_conflicting_columns(base_df.union(base_df).union(null_id_df))
    deduplicated_rows = drop_near_duplicates(documents_df).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [None, 0, 3, 4, 5]
    assert set(deduplicated_rows) <= set(documents_df.collect())


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_different_texts_with_same_id_are_distinct_documents(spark):
    rng = Random(5)
    text_a = generate_text(rng, 60)
    text_b = generate_text(rng, 60)
    hot_key_rows = [(7, generate_text(rng, 30)) for _ in range(200)]
    rows = [(1, text_a), (1, text_b), (2, text_b), (None, text_a), *hot_key_rows]
    documents_df = make_df(spark, rows, "doc_id long, text string")
    assert Counter(drop_near_duplicates(documents_df).collect()) == Counter(
        rows[:2] + rows[3:]
    )
    actual = Counter(find_near_duplicates(documents_df).drop("n_shingles").collect())
    assert actual == {
        (1, 1, True): 2,
        (2, 1, False): 1,
        (None, None, True): 1,
        (7, 7, True): 200,
    }


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    documents_df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id"
    )
    deduplicated_df = drop_near_duplicates(
        documents_df.selectExpr("doc_id", "concat('word', doc_id) AS text")
    )
    plan_lines = (
        deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
    assert deduplicated_df.count() == 2001
