"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
but the last return full `documents` rows, and all return an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadswing.llm.minhash import drop_near_duplicates
from loadswing.llm.mixing import measure_documents, sample_mixture
from loadswing.llm.packing import pack_chunks, write_sequences
from loadswing.llm.quality import STANDARD_POLICY, drop_low_quality
from loadswing.llm.queries import (
    MIX_BUDGET,
    SEQUENCE_TOKENS,
    compute_mix_thresholds,
    build_training_segments,
)
from loadswing.llm.shingles import SimilarityRule
from loadswing.llm.toxicity import drop_toxic, train_toxicity_model
from loadswing.sources.files import ScratchTableChain, short_lived_scratch
from loadswing.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Only the text is checked, so duplicate rows get the same result and null ids have no effect.
    """
    return drop_low_quality(docs, STANDARD_POLICY)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled `documents`.

    Null and empty texts are kept. Only the text is scored, so duplicate rows get the same result
    and null ids have no effect.
    """
    examples = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity_model(examples, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster and per duplicated (id, text) pair.

    Rows with no words or a null id are never duplicates. A shared id alone is not a match.
    """
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row is returned zero, one or two times.

    A null source is its own group, null texts have zero weight, and duplicates count separately.
    """
    return sample_mixture(
        docs, compute_mix_thresholds(measure_documents(docs)), MIX_BUDGET
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with its token `ids`, sequence and offset in that sequence.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return pack_chunks(build_training_segments(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTableChain(spark)
    for name, stage in STAGES:
        docs = scratch_tables.store(name, partial(stage, spark, docs, sf_dir))
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline and write training-ready sequences to the new directory `output_dir`."""
    with short_lived_scratch(spark):
        return write_sequences(run(spark, sf_dir), output_dir)
