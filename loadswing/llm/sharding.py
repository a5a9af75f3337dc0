"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL functions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. When shards
are added, rows either stay in place or move to a new shard, with minimal data movement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import as_column
from loadswing.llm.frames import add_row_number_by_hash

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_UINT32_MODULUS = 2**32
# With n shards, a key takes about ln(n) jumps and never more than n. Even with two billion shards,
# the probability of exceeding this limit, which raises an error, is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching other jump hash implementations."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be from 1 to 2**31 - 1")

    def next_state(high: Column, low: Column, shard: Column) -> Column:
        high, low = _lcg_step(high, low)
        target = F.floor((shard + 1) * (2.0**31 / (F.shiftright(high, 1) + 1)))
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        return F.when(
            acc.target < num_shards, next_state(acc.high, acc.low, acc.target)
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        return F.when(
            acc.target < num_shards, F.raise_error("too many jumps")
        ).otherwise(acc.shard)

    initial_state = next_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), F.lit(0)
    )
    jumps = F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS))
    return F.aggregate(jumps, initial_state, jump, finalize).cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string so type widening moves no rows."""
    return jump_hash(F.xxhash64(as_column(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row number within the shard.

    Rows with equal keys, including null, share a shard. Slots are ordered by a hash of `doc_id`, or
    of the key if that column is missing. Duplicate rows get distinct slots. Empty input yields
    empty output.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    return add_row_number_by_hash(
        sharded_df, "shard", ["doc_id" if "doc_id" in df.columns else key], "slot"
    )


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from `shard` to `grown_shard` when the shard count increases."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    shard_columns = {
        "shard": shard_for_key(key, num_shards),
        "grown_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_columns).filter(F.col("grown_shard") >= num_shards)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new Parquet table partitioned by shard."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step using 32-bit halves, because Spark raises on integer overflow.

    The multiplier's low half is treated as negative so that every product fits in a long.
    """
    mult_high = _LCG_MULTIPLIER // _UINT32_MODULUS + 1
    mult_low = _LCG_MULTIPLIER % _UINT32_MODULUS - _UINT32_MODULUS
    low_product = low * mult_low + 1
    high_sum = (
        F.shiftright(low_product, 32)
        + _low_32_bits(high * mult_low)
        + _low_32_bits(low * mult_high)
    )
    return _low_32_bits(high_sum), _low_32_bits(low_product)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_UINT32_MODULUS - 1)
