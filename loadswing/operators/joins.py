"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from loadswing.functions.values import all_not_null, quoted, row_hash
from loadswing.operators.tasks import MAX_HOT_KEYS, deal, estimate_key_counts
from loadswing.sources.files import checkpoint

BROADCAST_BYTES_SETTING = "spark.loadswing.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

ROWS_PER_SALT = 100_000
# Maximum number of 64-bit words in the broadcast bitmap of join key hashes.
_HASH_WORDS = 2**20


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be heavily skewed, to `lookup_df`, which has few rows per key.

    Uses a broadcast join if `lookup_df` is small enough, and a salted join otherwise. `lookup_df` is
    evaluated first to estimate its size, so it should be cheap to compute. `how` is left, inner,
    semi or anti.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def lookup_high_cardinality(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup`, but estimate key counts, as exact counts of near-unique keys are too costly."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    counts = estimate_key_counts(df, join_keys)
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    return salted_join(
        df, lookup_df, join_keys, how, counts=counts, total_rows=total_rows
    )


def prefilter_by_key_hash(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], also: Column
) -> DataFrame:
    """Prefilter `df` for a join without shuffling it, using a broadcast bitmap of key hashes.

    Keeps all rows that have a matching key in `lookup_df` or satisfy `also`, plus a few false
    positives from hash collisions. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_HASH_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = checkpoint(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    return joined_df.filter(also | (F.col("_bits").bitwiseAND(bit_mask) != 0)).drop(
        "_word", "_bits"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Compute the estimated size of `df` in bytes and check it against the broadcast threshold."""
    threshold_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return _estimate_size_bytes(df) <= int(threshold_bytes)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
    total_rows: float = 0,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` in proportion to its row count.

    Rows of `lookup_df` are replicated only for hot keys. Null keys never match, so they can go to
    any partition. Pass `counts` to reuse precomputed per-key row counts.
    Passing an estimate of `total_rows` also limits the number of rows each task sorts.
    """
    join_keys = list(join_keys)
    counts = df.groupBy(*join_keys).count() if counts is None else counts
    salt_counts = counts.select(
        *join_keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )
    top_keys = (
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(checkpoint(top_keys))
    num_salts = F.coalesce("_salts", F.lit(1))

    content_hash = row_hash(df.schema)
    salt = F.when(all_not_null(*join_keys), F.pmod(content_hash, num_salts)).otherwise(
        content_hash
    )
    salted_df = (
        df.join(hot_keys, join_keys, "left").withColumn("_salt", salt).drop("_salts")
    )

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = (
        lookup_df.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    salted_df, replicated_df = (
        deal(side, [*join_keys, "_salt"], total_rows)
        for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size = F.lit(8 * (len(df.columns) + 2)).cast("long")
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)) or not isinstance(
            data_type, AtomicType
        ):
            string_value = F.col(quoted(field.name)).cast("string")
            row_size += F.coalesce(F.octet_length(string_value), F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0
