"""Predefined corpus queries and pipeline steps, with their configuration.

Each query takes a SparkSession and the directory containing the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.llm import manifest, mixing, quality
from loadswing.llm.decontamination import build_benchmark_windows, find_contamination
from loadswing.llm.embedding_dedup import find_near_duplicate_vectors
from loadswing.llm.extraction import extract_main_text
from loadswing.llm.minhash import find_near_duplicates
from loadswing.llm.ngram_counts import train_ngram_model
from loadswing.llm.ngram_model import score_texts
from loadswing.llm.packing import tokenize_and_chunk, pack_chunks
from loadswing.llm.sharding import assign_shards, shard_for_key
from loadswing.llm.shingles import SimilarityRule
from loadswing.llm.text import lower_ascii
from loadswing.llm.toxicity import score_toxicity, train_toxicity_model
from loadswing.llm.url_filter import (
    UNWANTED_PATTERNS,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from loadswing.llm.whitening import is_valid_vector, whiten
from loadswing.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

NUM_SHARDS = 24

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

# Embeddings are quantized to integers before whitening so that their sums are exact.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
WHITENED_COMPONENTS = 32

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return build_sequence_layout(read_table(spark, sf_dir, "documents"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95, keeping the first per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), cosine=0.95
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality report with pass/fail results for the base and standard policies."""
    report = quality.apply_policy(
        quality.build_quality_report(read_table(spark, sf_dir, "documents"))
    )
    core_metrics = list(quality.MEASUREMENTS)[:5]
    extra_metrics = list(quality.MEASUREMENTS)[5:]
    base_failed = quality.BASE_POLICY.rejects(F.col("failures")).alias("base_failed")
    return report.select(
        "doc_id",
        *core_metrics,
        base_failed,
        "kept",
        "policy",
        "failures",
        *extra_metrics,
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "container", "by_consensus"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(metadata, NUM_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix 1.5 times the corpus size."""
    doc_sizes = mixing.measure_documents(read_table(spark, sf_dir, "documents"))
    mixed = mixing.count_copies(
        doc_sizes, compute_mix_thresholds(doc_sizes), MIX_BUDGET
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity on 3-word shingles, keeping one per cluster."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(documents, SimilarityRule(shingle_words=3, percent=85))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _fold_id(7) == 2
    model = train_ngram_model(documents.filter(~held_out), order=3)
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to a URL `pattern`."""
    sites = _create_literal_df(spark, SITE_RULES).toDF("host", "path", "verdict")
    blocklist = _create_literal_df(
        spark, tuple((pattern, "block") for pattern in UNWANTED_PATTERNS)
    )
    rules = build_site_rules(sites).union(
        build_pattern_rules(blocklist.toDF("pattern", "verdict"))
    )
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    )
    rule, pattern = (
        F.when(verdicts.rule_kind == kind, verdicts.rule)
        for kind in ("site", "pattern")
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the Merkle manifest and check which proofs fail when 20% of documents are lowercased."""
    audit_text = F.when(_fold_id(5) == 0, lower_ascii("text")).otherwise(F.col("text"))
    leaves = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        manifest.leaf_hash().alias("leaf"),
        manifest.leaf_hash([*manifest.DOCUMENT_FIELDS[:-1], audit_text]).alias(
            "offered"
        ),
    )
    proofs = manifest.build_manifest(leaves).select(
        *("doc_id", "leaf", "subroot", "root"),
        manifest.proof_digest().alias("proof_sha256"),
        manifest.compute_root_from_proof("offered").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and summarize the matched items."""
    windows = build_benchmark_windows(
        read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(documents, windows).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        *("contaminated", "spans"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project valid embeddings onto the top 32 principal components, scaled to unit variance.

    `deviation` is the quantized vector's squared distance from the mean, times n squared. It is
    exact, or null on long overflow. Vectors with a value outside the quantization range are dropped.
    """

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)

    valid_embeddings = read_table(spark, sf_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    quantized = valid_embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("x")
    )
    whitened, model, identity_error = whiten(quantized, "x", WHITENED_COMPONENTS)

    n = F.lit(model.fit.weight).cast("long")
    sums = F.lit([str(total) for total in model.fit.sums]).try_cast("array<long>")
    deviation = F.aggregate(
        F.zip_with(
            "x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
        ),
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    with_deviation = whitened.withColumn("deviation", deviation)
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` into sequences, replacing each chunk's token IDs with a checksum."""
    return pack_chunks(
        build_training_segments(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_segments(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `documents` into chunks of at most `SEQUENCE_TOKENS` tokens and add `ids_crc32`.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        documents, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def compute_mix_thresholds(doc_sizes: DataFrame) -> DataFrame:
    """Compute sampling thresholds for the standard mix, with round-robin source weights 5, 2, 1."""
    sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(doc_sizes), MIX_WEIGHTS
    )
    targets = mixing.allocate_budgets(sources, [MIX_BUDGET], MIX_MAX_COPIES)
    return mixing.find_thresholds(doc_sizes, targets)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _create_literal_df(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...]
) -> DataFrame:
    return spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
    )
