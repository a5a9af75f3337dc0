"""Detect near-duplicate documents with a multi-index Hamming join of MinHash signatures.

Signatures within `radius` symbols of each other must, by the pigeonhole principle, have a chunk
that differs in at most `chunk_errors` symbols (Norouzi, Punjani and Fleet, 2012). Each chunk is
therefore indexed once per combination of symbols that may differ, with those symbols masked, which
guarantees that such a pair shares a join key. The resulting candidate clusters are then verified
against full shingle sets.

Identical sets are deduplicated before the search. Only a cluster's spanning edges are written,
never all its pairs, and full shingle sets are built only for candidates.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import row_hash
from loadswing.llm.frames import add_row_number_in_order, unpack_row, pack_row
from loadswing.llm.graph import (
    BUCKET_ROWS,
    LINK_SCHEMA,
    find_bucket_candidates,
    connected_components,
    find_neighbours_in_groups,
    build_spanning_stars,
)
from loadswing.llm.set_overlap import BLOCK_SHINGLES, find_verified_components
from loadswing.llm.shingles import SYMBOL_BITS, SimilarityRule, fingerprint, shingle_set
from loadswing.operators.joins import lookup, salted_join
from loadswing.operators.kernels import map_groups
from loadswing.sources.files import checkpoint, materialize


def find_near_duplicates(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    bucket_rows: int = BUCKET_ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, and that document is kept.
    Texts that are null or have no words never match. Neither do rows with a null `doc_id`, which
    have no component and are kept. Duplicate rows get the same result. Different texts with the
    same `doc_id` are treated as separate documents. Empty input produces empty output.
    `bucket_rows` and `block_shingles` only affect how the work is partitioned.
    """
    rows, id_mapping = _assign_node_ids(documents)
    components = _find_components(
        rows.select("node", "_row.text"), rule, bucket_rows, block_shingles
    )
    if id_mapping is not None:
        for column in ("node", "component"):
            with_ids = lookup(
                components,
                id_mapping.select(F.col("node").alias(column), "id"),
                [column],
            )
            components = with_ids.withColumn(column, F.col("id")).select(
                components.columns
            )
    return components.toDF("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` keeps, deduplicated by id and text."""
    rows, _ = _assign_node_ids(documents)
    components = _find_components(
        rows.select("node", "_row.text"), rule, BUCKET_ROWS, BLOCK_SHINGLES
    )
    node_counts = components.filter(F.isnotnull("node")).groupBy("node", "kept").count()
    duplicate_nodes = checkpoint(node_counts.filter("NOT kept OR count > 1"))
    deduplicated = lookup(rows, duplicate_nodes.select("node"), ["node"], "anti")
    if not duplicate_nodes.filter("kept").isEmpty():
        duplicate_rows = lookup(
            rows, duplicate_nodes.filter("kept").select("node"), ["node"], "semi"
        )
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("content"))
        first_rows = duplicate_rows.withColumn("place", row_number).filter("place = 1")
        deduplicated = deduplicated.unionByName(first_rows.drop("place"))
    return unpack_row(deduplicated, documents, [])


def _assign_node_ids(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Pack each row and assign it a `node`, which is its document id if all ids are unique.

    Otherwise, number the distinct (id, text) pairs in id order and also return the mapping from
    `node` to `id`.
    """
    doc_id = F.col("doc_id").cast("long").alias("id")
    content_hash = row_hash(documents.schema).alias("content")
    rows = documents.select(
        pack_row(documents), content_hash, doc_id, F.xxhash64("text").alias("text")
    )
    rows_with_id = rows.filter(F.isnotnull("id"))
    keys = ["id", "text"]
    if rows_with_id.groupBy("id").count().filter("count > 1").isEmpty():
        return rows.selectExpr("_row", "content", "id AS node"), None
    pairs = materialize(
        rows_with_id.select(*keys).distinct().withColumn("corpus", F.lit(0)), "ids"
    )
    id_mapping = materialize(
        add_row_number_in_order(pairs, "corpus", keys, "node").drop("corpus"), "nodes"
    )
    return lookup(rows, id_mapping, keys).select("_row", "content", "node"), id_mapping


def _find_components(
    texts: DataFrame, rule: SimilarityRule, bucket_rows: int, block_shingles: int
) -> DataFrame:
    """Return `n_shingles`, `component` (its smallest node) and `kept` per `node` and `text`."""
    fingerprinted = texts.select("node", fingerprint("text", rule).alias("print"))
    fingerprints = materialize(fingerprinted.select("node", "print.*"), "fingerprints")

    # Together, the digest and the signature hash identify a shingle set with 128 bits.
    is_valid = (F.col("n_shingles") > 0) & F.isnotnull("node")
    fingerprints = fingerprints.withColumn(
        "check", F.when(is_valid, F.xxhash64("signature", "n_shingles"))
    )
    valid_fingerprints = fingerprints.filter(is_valid)
    distinct_sets = valid_fingerprints.groupBy("digest", "check").agg(
        F.min("node").alias("other"),
        F.first("signature").alias("signature"),
        F.count("*").alias("count"),
    )
    distinct_sets = materialize(distinct_sets, "sets")

    candidate_edges = find_hamming_links(
        distinct_sets.withColumnRenamed("other", "node"), rule, bucket_rows
    )
    clusters = connected_components(candidate_edges).toDF("node", "family")
    candidate_texts = lookup(texts, clusters, ["node"], "inner").distinct()
    shingle_sets = candidate_texts.select(
        "node", "family", shingle_set("text", rule).alias("set")
    )
    shingle_sets = shingle_sets.select("node", "family", "set.*")
    components = find_verified_components(
        shingle_sets, rule.percent, block_shingles
    ).toDF("other", "component")

    matched_sets = distinct_sets.join(components, "other", "left").filter(
        "count > 1 OR component IS NOT NULL"
    )
    rows = fingerprints.drop("signature")
    matched_sets = matched_sets.drop("signature")
    component = F.coalesce("component", "other", "node")
    return salted_join(
        rows, matched_sets, ["digest", "check"], counts=distinct_sets
    ).select(
        "node",
        "n_shingles",
        component.alias("component"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def find_hamming_links(
    signatures: DataFrame, rule: SimilarityRule, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges that connect all `node`s whose `signature`s are within the Hamming radius.

    Members of an oversized bucket are all linked to its leader without a distance check. This takes
    linear time and misses no pairs; verification against full shingle sets removes false positives.
    """
    signatures = signatures.select("node", "signature")
    radius = rule.radius
    chunk_symbols = rule.chunk_symbols
    symbol_mask = 2**SYMBOL_BITS - 1
    masks = [
        F.lit(
            ~sum(symbol_mask << SYMBOL_BITS * symbol for symbol in masked_symbols)
        ).cast("long")
        for masked_symbols in combinations(range(chunk_symbols), rule.chunk_errors)
    ]
    chunks = signatures.select(
        "node", F.posexplode("signature").alias("place", "chunk")
    )
    bucket_key = F.xxhash64("place", "blank", F.col("chunk").bitwiseAND(F.col("blank")))
    index_entries = chunks.withColumn("blank", F.explode(F.array(*masks))).select(
        bucket_key.alias("key"), "node", F.lit(True).alias("is_home")
    )
    candidates = find_bucket_candidates(index_entries, bucket_rows)

    def link_within_radius(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        nodes = table["node"].to_numpy()
        packed = pc.list_flatten(table["signature"]).to_numpy()
        unpacked = (
            packed[:, None] >> SYMBOL_BITS * np.arange(chunk_symbols)
        ) & symbol_mask
        rows = unpacked.astype(np.uint16).reshape(len(nodes), -1)
        pairs = find_neighbours_in_groups(
            bounds, lambda a, b: (rows[a] != rows[b]).sum(1) <= radius
        )
        return build_spanning_stars(*nodes[pairs])

    groups = candidates.filter("NOT is_crowded").join(signatures, "node")
    checked_edges = map_groups(groups, ["leader"], link_within_radius, LINK_SCHEMA)
    return checked_edges.union(candidates.filter("is_crowded").select("node", "leader"))
