"""Build a Merkle manifest of a corpus, with an inclusion proof for every document.

Each source has a tree over its documents, and a top-level tree combines the source subroots. A
tree's leaves are split into aligned partitions, each of which hashes its own subtree. The upper
levels are computed by a butterfly exchange: at every step, partitions whose indices differ in just
one digit (in base `fanout`) exchange their current roots, and each computes the parent hash
locally. The hashes a partition receives form the upper part of its leaves' proofs, so no top-down
pass is needed to distribute them.

Only digests are shuffled, and no group is larger than one partition, regardless of source size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import as_column
from loadswing.llm.frames import (
    join_lookup,
    add_row_number_in_order,
    unpack_row,
    pack_row,
)
from loadswing.operators.joins import lookup
from loadswing.sources.files import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<left: string, right: string>>"
_PARTITION_KEY = ["tree", "size", "partition"]


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree parameters. Nodes have up to `fanout` children; `partition_levels` only sizes partitions."""

    fanout: int = 16
    partition_levels: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.partition_levels < 1:
            raise ValueError(
                "fanout must be at least 2, and partition_levels at least 1"
            )

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.partition_levels


def leaf_hash(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    return _sha256(*map(_length_prefix_field, fields))


def build_document_manifest(
    documents: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """Return `doc_id`, `source`, `leaf` and the `build_manifest` columns for each document."""
    return build_manifest(
        documents.select("doc_id", "source", leaf_hash().alias("leaf")), shape
    )


def build_manifest(
    leaves: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """Add `position`, `subroot`, `root` and `proof` to rows with a `source`, `doc_id` and `leaf`.

    Within a source, leaves are sorted by id (nulls last) and then by leaf hash; `position` is the
    zero-based index. Each duplicate row gets its own leaf, and a null leaf is treated as empty.
    Until one node remains, each group of `fanout` nodes is replaced by the hash of their
    concatenated digests, so a single leaf is its own subroot. Sources are sorted in byte order,
    nulls first. Empty input produces an empty manifest.

    The proof has one step per level up to the root, holding the concatenated `left` and `right`
    sibling hashes. All columns are shuffled, so drop text columns first.
    """
    positioned, source_count, max_tree_size = _assign_leaf_positions(leaves)
    lower_proofs = _butterfly_exchange(
        _build_subtrees(positioned, shape), max_tree_size, shape
    )
    subroots = lower_proofs.filter("partition = 0").select(
        F.lit(0).alias("tree"),
        F.lit(source_count).cast("long").alias("size"),
        lower_proofs["tree"].alias("place"),
        "hash",
        lower_proofs["tree"].alias("content"),
    )
    upper_subtrees = _build_subtrees(subroots, shape)
    upper_proofs = _build_leaf_proofs(
        upper_subtrees, _butterfly_exchange(upper_subtrees, source_count, shape), shape
    )
    upper_proofs = upper_proofs.selectExpr(
        "content AS tree", "top AS root", "proof AS above"
    )

    with_root = lookup(
        lower_proofs, materialize(upper_proofs, "subroots"), ["tree"], "inner"
    )
    roots = F.struct(F.col("hash").alias("subroot"), "root")
    partition_proofs = with_root.withColumns(
        {"hash": roots, "proof": F.concat("proof", "above")}
    )
    leaf_proofs = _build_leaf_proofs(
        _build_subtrees(positioned, shape), partition_proofs, shape
    )
    manifest = leaf_proofs.selectExpr(
        "content AS _row", "place AS position", "top.*", "proof"
    )
    return unpack_row(manifest, leaves, manifest.columns[1:])


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the Merkle root from a leaf and its proof. Changing either changes the root."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256(step["left"], node, step["right"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling hashes, ordered bottom-up and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _sha256(F.concat_ws("", siblings))


def verify_documents(documents: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Add `verified`: whether the manifest proves this exact row is under the trusted `root`."""
    verified_leaves = (
        manifest.filter(compute_root_from_proof("leaf") == root)
        .select("leaf")
        .distinct()
    )
    flags = materialize(verified_leaves, "leaves").withColumn("verified", F.lit(True))
    flagged = join_lookup(documents, flags, leaf=leaf_hash())
    return flagged.withColumn("verified", F.isnotnull("verified"))


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with `tree`, tree `size` and `place`, the tree count and the max size."""
    staged = leaves.select(
        _length_prefix_field("source").alias("name"),
        "source",
        "doc_id",
        F.coalesce("leaf", F.lit("")).alias("hash"),
        # Materialized once, so this id breaks ties between duplicates consistently across retries.
        F.monotonically_increasing_id().alias("serial"),
        pack_row(leaves).alias("content"),
    )
    staged = materialize(staged, "leaves")
    sources = staged.groupBy("name", "source").agg(F.count("*").alias("size"))
    sources = sources.withColumns(
        {"corpus": F.lit(0), "is_named": F.isnotnull("source")}
    )
    sources = materialize(sources, "sources")
    trees = add_row_number_in_order(sources, "corpus", ["is_named", "source"], "tree")
    trees = materialize(trees.select("name", "size", "tree"), "trees")
    tree_count, max_tree_size = trees.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()

    numbered = add_row_number_in_order(
        staged, "name", ["doc_id", "hash", "serial"], "place"
    )
    positioned = lookup(numbered, trees, ["name"], "inner")
    positioned = positioned.select("tree", "size", "place", "hash", "content")
    return materialize(positioned, "places"), tree_count, max_tree_size


def _build_subtrees(leaves: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Return one row per partition, with its root `hash` and its nodes nested in `content`."""
    partition = F.expr(f"place div {shape.partition_leaves}")
    nodes = leaves.withColumn("partition", partition).repartition(*_PARTITION_KEY)
    children = F.sort_array(F.collect_list(F.struct("place", "hash", "content"))).alias(
        "content"
    )
    for level in range(shape.partition_levels):
        by_parent = nodes.groupBy(
            *_PARTITION_KEY, F.expr(f"place div {shape.fanout}").alias("parent")
        )
        child_hashes = F.concat_ws("", "content.hash")
        parent_hash = F.when(
            F.col("size") > shape.fanout**level, _sha256(child_hashes)
        ).otherwise(child_hashes)
        nodes = (
            by_parent.agg(children)
            .withColumn("hash", parent_hash)
            .withColumnRenamed("parent", "place")
        )
    return nodes


def _butterfly_exchange(
    subtrees: DataFrame, max_tree_size: int, shape: MerkleTreeShape
) -> DataFrame:
    """Return each partition with its tree's root as `hash` and its inclusion `proof`."""
    roots = subtrees.select(
        *_PARTITION_KEY, "hash", F.array().cast(_PROOF_TYPE).alias("proof")
    )
    stride = 1
    while stride * shape.partition_leaves < max_tree_size:
        roots = _butterfly_step(roots, stride, shape)
        stride *= shape.fanout
    return materialize(roots, "roots")


def _butterfly_step(roots: DataFrame, stride: int, shape: MerkleTreeShape) -> DataFrame:
    """Run one exchange step, where each partition's current root covers `stride` partitions.

    Each group contains the partition in a given `lane` from every sibling subtree. A tree's last
    subtree may have fewer partitions than lanes, in which case they fill the rest round-robin.
    """
    subtree = F.expr(f"partition div {stride}")
    own_lane = F.col("partition") % stride
    num_partitions = F.expr(f"(size - 1) div {shape.partition_leaves} + 1")
    width = F.least(F.lit(stride), num_partitions - subtree * stride)
    last_lane = F.when(subtree % shape.fanout > 0, stride - 1).otherwise(own_lane)
    with_lane = roots.withColumn("lane", own_lane)
    replicated = _replicate_to_lanes(
        with_lane, width, last_lane, stride, shape
    ).withColumns(
        {
            "parent": F.expr(f"partition div {stride * shape.fanout}"),
            "proof": F.when(F.col("lane") == own_lane, F.col("proof")),
        }
    )
    window = Window.partitionBy("tree", "parent", "lane").orderBy("partition")
    frames = {
        "left": (Window.unboundedPreceding, -1),
        "right": (1, Window.unboundedFollowing),
    }
    with_siblings = replicated.withColumns(
        {
            side: F.concat_ws(
                "", F.collect_list("hash").over(window.rowsBetween(*frame))
            )
            for side, frame in frames.items()
        }
    )
    parent_columns = {
        "hash": _sha256("left", "hash", "right"),
        "proof": F.concat("proof", F.array(F.struct("left", "right"))),
    }
    has_parent = num_partitions > stride
    return with_siblings.filter(F.isnotnull("proof")).select(
        *_PARTITION_KEY,
        *(
            F.coalesce(F.when(has_parent, expr), name).alias(name)
            for name, expr in parent_columns.items()
        ),
    )


def _replicate_to_lanes(
    df: DataFrame,
    lane_step: Column,
    last_lane: Column,
    max_copies: int,
    shape: MerkleTreeShape,
) -> DataFrame:
    """Replicate each row from its `lane` to `last_lane` by `lane_step`, up to `max_copies` times.

    A single trailing partition has to fill every lane. To keep one task from making all its copies,
    replication runs in rounds, each expanding a row to at most `shape.partition_leaves` copies.
    """
    while True:
        remaining_copies = max(1, max_copies // shape.partition_leaves)
        end = F.least(last_lane, F.col("lane") + lane_step * max_copies - 1)
        df = df.withColumn(
            "lane", F.explode(F.sequence("lane", end, lane_step * remaining_copies))
        )
        if remaining_copies == 1:
            return df
        df = df.repartition("tree", "partition", "lane")
        max_copies = remaining_copies


def _build_leaf_proofs(
    subtrees: DataFrame, partition_proofs: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Explode each subtree locally into leaves, prepending its levels to the partition's proof."""
    roots = partition_proofs.select(
        *_PARTITION_KEY, F.col("hash").alias("top"), "proof"
    )
    nodes = subtrees.join(roots, _PARTITION_KEY)
    for level in reversed(range(shape.partition_levels)):
        child_hashes = F.col("content.hash").alias("run")
        children = nodes.select("size", "top", "proof", child_hashes, "content").select(
            "size", "top", "proof", "run", F.posexplode("content").alias("at", "child")
        )
        step = F.struct(
            F.concat_ws("", F.slice("run", 1, F.col("at"))).alias("left"),
            F.concat_ws("", F.slice("run", F.col("at") + 2, shape.fanout)).alias(
                "right"
            ),
        )
        extended_proof = F.when(
            F.col("size") > shape.fanout**level, F.concat(F.array(step), "proof")
        )
        proof = F.coalesce(extended_proof, "proof").alias("proof")
        nodes = children.select("size", "top", proof, "child.*")
    return nodes


def _length_prefix_field(field: Column | str) -> Column:
    text = as_column(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _sha256(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)
