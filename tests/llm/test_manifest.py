from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

from pyspark.sql import functions as F

from loadswing.llm.manifest import (
    MerkleTreeShape,
    build_manifest,
    build_document_manifest,
    compute_root_from_proof,
    leaf_hash,
    verify_documents,
)
from loadswing.llm.queries import manifest_audit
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


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree locally, level by level, and return its root and each leaf's proof."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + fanout]),
                )
            )
        level = [
            digest(*level[start : start + fanout])
            for start in range(0, len(level), fanout)
        ]
        positions = [position // fanout for position in positions]
    return level[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return each row with its position, subroot, root and inclusion proof."""
    sources = sorted(
        {row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_leaf(*row))
    )
    source_groups = [
        [row for row in sorted_rows if row[3] == source] for source in sources
    ]
    trees = [
        reference_merkle_tree([hash_leaf(*row) for row in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, position, subroot, root, (*proofs[position], *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]


def assert_matches_reference_manifest(
    session, rows: list[tuple], shape: MerkleTreeShape
) -> None:
    actual = build_document_manifest(
        make_df(session, rows, DOCUMENT_SCHEMA), shape
    ).collect()
    assert Counter((*row[:-1], tuple(row.proof)) for row in actual) == Counter(
        (row[0], row[3], hash_leaf(*row), *rest)
        for row, *rest in reference_manifest(rows, shape.fanout)
    )


def test_merkle_trees_of_varying_sizes_match_reference(strained):
    # With three leaves per partition, the larger sources need up to four shuffle rounds.
    sources = [
        f"s{size}" for size in (*range(1, 32), 81, 82, 85, 118) for _ in range(size)
    ]
    ids = Random(1).sample(range(-5000, 5000), len(sources))
    rows = [
        (doc_id, f"text {doc_id}", "en", source, 7)
        for doc_id, source in zip(ids, sources)
    ]
    assert_matches_reference_manifest(
        strained, rows, MerkleTreeShape(fanout=3, partition_levels=1)
    )


def test_nulls_ties_and_duplicate_rows_are_ordered_deterministically(spark):
    sources = [None, "", "-", "Z", "a", "é", "\uffff", "🙂"]
    rows = [
        (n % 3 or None, text, None, source, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for source in sources
    ]
    assert_matches_reference_manifest(
        spark, rows + [(7, "again", "en", "a", 5)] * 600, MerkleTreeShape()
    )


def test_single_leaf_is_root_and_extra_columns_are_preserved(spark):
    documents_df = with_conflicting_columns(make_documents(spark, ["only"])).withColumn(
        "Root", F.lit("old")
    )
    (row,) = build_manifest(documents_df.withColumn("leaf", leaf_hash())).collect()
    assert (row.position, row.subroot, row.root, row.proof) == (
        0,
        row.leaf,
        row.leaf,
        [],
    )
    assert {row[name] for name in CONFLICTING_COLUMNS} == {
        "extra"
    } and "Root" not in row


def test_only_unmodified_documents_in_manifest_are_verified(spark, tmp_path):
    documents_df = make_documents(
        spark, [f"Text {n}" for n in range(40)], ["a", "b", None]
    )
    built_manifest_df = build_document_manifest(documents_df.filter("doc_id < 39"))
    assert "Python" not in get_physical_plan(built_manifest_df)
    built_manifest_df.write.parquet(str(tmp_path / "manifest"))
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert manifest_df.filter(
        compute_root_from_proof("leaf") != F.col("root")
    ).isEmpty()

    # Intentionally corrupt the text of document 1 and the proof of document 2.
    tampered_documents_df = documents_df.withColumn(
        "text", F.expr("if(doc_id = 1, lower(text), text)")
    )
    tampered_manifest_df = manifest_df.withColumn(
        "proof", F.expr("if(doc_id = 2, reverse(proof), proof)")
    )
    result_df = verify_documents(
        with_conflicting_columns(tampered_documents_df),
        tampered_manifest_df,
        manifest_df.first().root,
    )
    assert sorted(row.doc_id for row in result_df.filter("NOT verified").collect()) == [
        1,
        2,
        39,
    ]


def test_sample_data_audit_matches_reference(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = []
    for row, _, subroot, root, proof in reference_manifest(
        read_table(spark, sample_dir, "documents").collect()
    ):
        should_tamper = crc32(str(row.doc_id).encode()) % 5 == 0 and row.text
        audited_text = row.text.encode().lower().decode() if should_tamper else row.text
        computed_root = hash_leaf(row.doc_id, audited_text, *row[2:])
        for left, right in proof:
            computed_root = digest(left, computed_root, right)
        proof_hash = digest(*(left + right for left, right in proof))
        expected.append(
            (
                row[0],
                hash_leaf(*row),
                subroot,
                root,
                proof_hash,
                computed_root,
                computed_root == root,
            )
        )
    assert sorted(manifest_audit(spark, sample_dir).collect()) == sorted(expected)
    assert {row[-1] for row in expected} == {True, False}


def test_empty_table(spark):
    assert build_document_manifest(make_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
